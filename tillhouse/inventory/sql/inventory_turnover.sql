-- uses: valid_items, product_catalog
WITH sold AS (
    SELECT product_id, category, stock_qty AS current_stock, safety_stock,
           count(DISTINCT order_id) AS total_orders, count(order_id) AS total_units_sold,
           round(avg(price) + 1e-9, 2)::DECIMAL(18,2) AS avg_selling_price, sum(price)::DECIMAL(18,2) AS total_revenue,
           count(order_id) / nullif(stock_qty, 0) AS ratio
    FROM product_catalog LEFT JOIN inventory USING (product_id) LEFT JOIN valid_items USING (product_id)
    GROUP BY product_id, category, stock_qty, safety_stock
)
SELECT * EXCLUDE (ratio), round(ratio * (1 + 1e-13), 4) AS turnover_ratio,
       if(total_units_sold = 0, 'Dead Stock', if(ratio < 0.1, 'Slow Moving', if(ratio < 0.5, 'Normal', 'Fast Moving')))
           AS movement_class
FROM sold

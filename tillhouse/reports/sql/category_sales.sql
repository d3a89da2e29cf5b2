-- uses: valid_items, product_catalog
SELECT category AS category_en,
       count(DISTINCT order_id) AS order_count,
       count(*) AS item_count,
       sum(price)::DECIMAL(18,2) AS total_revenue,
       round(avg(price) + 1e-9, 2)::DECIMAL(18,2) AS avg_price,
       round(avg(freight_value) + 1e-9, 2)::DECIMAL(18,2) AS avg_freight
FROM valid_items JOIN product_catalog USING (product_id)
GROUP BY category

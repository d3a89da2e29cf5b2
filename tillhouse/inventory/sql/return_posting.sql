WITH coming_back AS (
    SELECT order_id, product_id, order_purchase_timestamp AS bought_at, count(*) AS units
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status IN ('returned', 'canceled')
    GROUP BY ALL
)
SELECT order_id, product_id, units, if(stock_qty IS NULL, 'unknown_product', 'returned') AS outcome,
       (stock_qty + sum(units) OVER so_far - units)::BIGINT AS old_stock,
       (stock_qty + sum(units) OVER so_far)::BIGINT AS new_stock
FROM coming_back LEFT JOIN inventory USING (product_id)
WINDOW so_far AS (PARTITION BY product_id ORDER BY bought_at, order_id)

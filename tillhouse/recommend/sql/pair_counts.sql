-- uses: basket_products
WITH sold AS (SELECT product_id, count(*) AS orders FROM basket_products GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS co_purchase_count,
       sold_x.orders AS orders_a, sold_y.orders AS orders_b
FROM basket_products x
JOIN basket_products y USING (order_id)
JOIN sold sold_x ON sold_x.product_id = x.product_id
JOIN sold sold_y ON sold_y.product_id = y.product_id
WHERE x.product_id < y.product_id
GROUP BY ALL
HAVING count(*) >= 5

SELECT product_id, if(count(order_id) > 0, 'refused', 'deleted') AS outcome,
       count(order_id) AS blocking_items, count(DISTINCT order_id) AS blocking_orders
FROM products JOIN inventory USING (product_id) LEFT JOIN order_items USING (product_id)
WHERE stock_qty = 0
GROUP BY product_id

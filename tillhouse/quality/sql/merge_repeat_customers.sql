SELECT order_id, shop_orders.customer_id AS old_customer_id, coalesce(survivor, shop_orders.customer_id) AS customer_id,
       customer_unique_id, coalesce(survivor <> shop_orders.customer_id, false) AS changed
FROM shop_orders
LEFT JOIN (SELECT *, min(customer_id) OVER (PARTITION BY customer_unique_id) AS survivor FROM customers) USING (customer_id)

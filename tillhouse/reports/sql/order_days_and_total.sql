-- uses: valid_items, timed_orders
SELECT order_id, shipping_days, coalesce(sum(price + freight_value), 0)::DECIMAL(12,2) AS order_total
FROM timed_orders LEFT JOIN valid_items USING (order_id)
GROUP BY ALL

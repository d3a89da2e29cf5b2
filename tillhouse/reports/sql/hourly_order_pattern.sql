SELECT *, row_number() OVER (ORDER BY order_count DESC, hour_of_day) = 1 AS is_peak
FROM (SELECT hour(order_purchase_timestamp)::INT AS hour_of_day, count(*) AS order_count FROM shop_orders GROUP BY 1)

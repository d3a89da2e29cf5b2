SELECT *,
       strftime(order_purchase_timestamp, '%Y-%m') AS month,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS shipping_days
FROM shop_orders

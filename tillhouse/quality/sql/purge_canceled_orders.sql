SELECT order_id,
       (SELECT count(*) FROM order_items WHERE order_id = gone.order_id) AS items_deleted,
       (SELECT count(*) FROM order_reviews WHERE order_id = gone.order_id) AS reviews_deleted,
       (SELECT count(*) FROM order_payments WHERE order_id = gone.order_id) AS payments_left,
       coalesce((SELECT sum(payment_value) FROM order_payments WHERE order_id = gone.order_id), 0)::DECIMAL(18,2) AS amount_left
FROM shop_orders gone
WHERE order_status = 'canceled'

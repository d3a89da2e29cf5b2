-- uses: valid_items, valid_reviews
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT seller_id) AS seller_count,
       sum(price)::DECIMAL(18,2) AS total_price,
       sum(freight_value)::DECIMAL(18,2) AS total_freight,
       sum(price + freight_value)::DECIMAL(18,2) AS total_amount,
       avg(review_score) AS avg_review_score
FROM shop_orders
JOIN customers USING (customer_id)
LEFT JOIN valid_items USING (order_id)
LEFT JOIN valid_reviews USING (order_id)
GROUP BY ALL

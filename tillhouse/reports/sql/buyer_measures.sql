-- uses: delivered_items
SELECT customer_unique_id,
       ((SELECT max(order_purchase_timestamp) FROM shop_orders)::DATE - max(order_purchase_timestamp)::DATE)::INT AS recency,
       count(DISTINCT order_id) AS frequency,
       sum(price)::DECIMAL(18,2) AS monetary
FROM delivered_items JOIN customers USING (customer_id)
GROUP BY customer_unique_id

-- uses: delivered_items
SELECT customer_state AS state, month, year(order_purchase_timestamp)::INT AS purchase_year,
       count(DISTINCT order_id) AS order_count,
       sum(price + freight_value)::DECIMAL(18,2) AS total_revenue
FROM delivered_items JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY ALL

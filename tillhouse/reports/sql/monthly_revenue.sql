-- uses: delivered_items
SELECT month,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(price + freight_value)::DECIMAL(18,2) AS total_revenue,
       round(avg(price + freight_value) + 1e-9, 2)::DECIMAL(18,2) AS avg_order_value
FROM delivered_items
GROUP BY month

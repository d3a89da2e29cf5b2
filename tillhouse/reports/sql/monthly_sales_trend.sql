-- uses: order_full
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(18,2) AS total_revenue
FROM order_full
WHERE order_status = 'delivered'
GROUP BY 1

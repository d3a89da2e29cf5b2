SELECT strftime(first_purchase, '%Y-%m') AS cohort,
       date_diff('month', first_purchase, order_purchase_timestamp)::INT AS months_later,
       count(DISTINCT customer_unique_id) AS buyers, count(*) AS order_count,
       max(count(DISTINCT customer_unique_id)) OVER (PARTITION BY cohort) AS cohort_size,
       round(100 * buyers / cohort_size + 1e-9, 2) AS retention_pct
FROM (
    SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
)
GROUP BY cohort, months_later

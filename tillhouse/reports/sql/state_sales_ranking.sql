-- uses: order_full
SELECT customer_state AS state,
       row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, customer_state NULLS FIRST)::INT AS rank,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(18,2) AS total_revenue,
       round(avg(total_amount) + 1e-9, 2)::DECIMAL(18,2) AS avg_order_value
FROM order_full
WHERE order_status = 'delivered'
GROUP BY customer_state

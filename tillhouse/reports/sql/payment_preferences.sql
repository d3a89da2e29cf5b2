SELECT *,
       round(100 * order_count / nullif(sum(order_count) OVER (), 0) + 1e-9, 1) AS order_share_pct,
       round(100 * total_payment / nullif(sum(total_payment) OVER (), 0) + 1e-9, 1) AS value_share_pct
FROM (
    SELECT payment_type,
           count(DISTINCT order_id) AS order_count,
           sum(payment_value)::DECIMAL(18,2) AS total_payment,
           round(avg(payment_value) + 1e-9, 2)::DECIMAL(18,2) AS avg_payment,
           round(avg(coalesce(payment_installments, 1)) + 1e-9, 1) AS avg_installments
    FROM order_payments
    WHERE payment_value >= 0 AND coalesce(payment_installments, 1) >= 1
    GROUP BY payment_type
)

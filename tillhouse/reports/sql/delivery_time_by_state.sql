-- uses: timed_orders
SELECT *, CASE WHEN avg_shipping_days < 15 THEN 'fast' WHEN avg_shipping_days < 25 THEN 'medium' ELSE 'slow' END AS speed_band
FROM (
    SELECT customer_state,
           count(*) AS delivered_orders,
           round(avg(shipping_days) * (1 + 1e-12), 1) AS avg_shipping_days,
           min(shipping_days) AS min_days,
           max(shipping_days) AS max_days,
           round(100 * count(*) FILTER (order_delivered_customer_date <= order_estimated_delivery_date) / count(*) + 1e-9, 2)
               AS on_time_rate_pct
    FROM timed_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND shipping_days IS NOT NULL
    GROUP BY customer_state
)

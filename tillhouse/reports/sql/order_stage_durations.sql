-- uses: timed_orders
WITH stages (month, stage, began, ended) AS (
    SELECT month, 'approval', order_purchase_timestamp, order_approved_at FROM timed_orders
    UNION ALL SELECT month, 'handling', order_approved_at, order_delivered_carrier_date FROM timed_orders
    UNION ALL SELECT month, 'carrier', order_delivered_carrier_date, order_delivered_customer_date FROM timed_orders
    UNION ALL SELECT month, 'versus_estimate', order_estimated_delivery_date, order_delivered_customer_date FROM timed_orders
)
SELECT month, stage, count(*) AS order_count, count(*) FILTER (hours < 0) AS negative_count,
       avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch_us(ended) - epoch_us(began)) / 3.6e9 AS hours FROM stages)
WHERE hours IS NOT NULL
GROUP BY ALL

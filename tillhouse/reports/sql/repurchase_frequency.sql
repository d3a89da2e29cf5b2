SELECT purchase_frequency, count(*) AS customer_count, round(100 * count(*) / sum(count(*)) OVER () + 1e-9, 2) AS pct
FROM (
    SELECT CASE WHEN count(*) >= 6 THEN '6+ times' WHEN count(*) >= 4 THEN '4-5 times'
                WHEN count(*) >= 2 THEN '2-3 times' ELSE 'One-time' END AS purchase_frequency
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
)
GROUP BY purchase_frequency

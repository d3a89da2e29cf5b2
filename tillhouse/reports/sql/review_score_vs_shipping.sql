-- uses: valid_reviews, timed_orders
SELECT review_score,
       count(*) AS review_count,
       round(100 * count(*) / sum(count(*)) OVER () + 1e-9, 2) AS pct,
       round(avg(shipping_days) * (1 + 1e-12), 1) AS avg_shipping_days
FROM valid_reviews JOIN timed_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY review_score

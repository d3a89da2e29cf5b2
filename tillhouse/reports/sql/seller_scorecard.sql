-- uses: delivered_items, valid_reviews
WITH sales AS (
    SELECT seller_id, seller_state, count(DISTINCT order_id) AS order_count, count(order_id) AS units,
           coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units
    FROM sellers LEFT JOIN delivered_items USING (seller_id)
    GROUP BY ALL
), opinions AS (
    SELECT seller_id, count(review_score) AS review_count,
           count(*) FILTER (review_score <= 2) AS negative_reviews, avg(review_score) AS avg_score
    FROM sellers
    LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM delivered_items) USING (seller_id)
    LEFT JOIN valid_reviews USING (order_id)
    GROUP BY ALL
)
SELECT * FROM sales JOIN opinions USING (seller_id)

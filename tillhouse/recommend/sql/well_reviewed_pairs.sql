-- uses: product_pair_rules, valid_reviews
WITH scores AS (
    SELECT product_id, round(avg(review_score) + 1e-9, 2) AS score
    FROM order_items JOIN valid_reviews USING (order_id)
    GROUP BY product_id
)
SELECT rules.*, x.score AS avg_score_a, y.score AS avg_score_b
FROM product_pair_rules rules
JOIN scores x ON x.product_id = product_a
JOIN scores y ON y.product_id = product_b
WHERE least(x.score, y.score) >= 3

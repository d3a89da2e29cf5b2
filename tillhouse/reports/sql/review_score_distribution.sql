-- uses: valid_reviews
SELECT review_score, count(*) AS review_count, round(100 * count(*) / sum(count(*)) OVER () + 1e-9, 2) AS pct
FROM valid_reviews
GROUP BY review_score

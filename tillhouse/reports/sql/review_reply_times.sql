-- uses: valid_reviews
SELECT strftime(review_creation_date, '%Y-%m') AS month, review_score,
       count(*) AS review_count, count(hours) AS answered_count,
       avg(hours) AS avg_reply_hours, median(hours) AS median_reply_hours
FROM (
    SELECT *, CASE WHEN review_answer_timestamp >= review_creation_date
                   THEN (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 END AS hours
    FROM valid_reviews
)
GROUP BY ALL

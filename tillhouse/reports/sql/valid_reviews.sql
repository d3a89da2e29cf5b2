SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5

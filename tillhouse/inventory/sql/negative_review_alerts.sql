-- uses: valid_reviews
SELECT review_id, order_id, arg_min(product_id, order_item_id) AS product_id, 'NEGATIVE_REVIEW' AS alert_type,
       printf('Order %s received score %d', order_id, review_score) AS alert_msg,
       review_creation_date AS created_at, false AS is_resolved
FROM valid_reviews JOIN order_items USING (order_id)
WHERE review_score <= 2
GROUP BY ALL

SELECT 'customers' AS table_name, customer_unique_id AS key_value, count(*) AS row_count,
       count(DISTINCT customers) AS distinct_rows, min(customer_id) AS kept_id
FROM customers GROUP BY customer_unique_id HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews', review_id, count(*), count(DISTINCT order_reviews), min(order_id)
FROM order_reviews GROUP BY review_id HAVING count(*) > 1

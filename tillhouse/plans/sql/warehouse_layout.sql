-- uses: inventory_audit_log
WITH stored (table_name, lookup_value, moment) AS (
    SELECT 'shop_orders', order_status, order_purchase_timestamp FROM shop_orders
    UNION ALL SELECT 'order_items', product_id, shipping_limit_date FROM order_items
    UNION ALL SELECT 'order_reviews', review_score::VARCHAR, review_creation_date FROM order_reviews
    UNION ALL SELECT 'inventory_log', product_id, created_at FROM inventory_audit_log
)
SELECT table_name, lookup_value, strftime(moment, '%Y-%m') AS month,
       count(*) AS row_count, min(moment) AS first_at, max(moment) AS last_at
FROM stored
GROUP BY ALL

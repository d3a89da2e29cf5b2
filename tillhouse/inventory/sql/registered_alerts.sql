-- uses: low_stock_alert_history, negative_review_alerts
SELECT *, if(product_id IN (SELECT product_id FROM products), 'stored', 'orphan') AS outcome
FROM (
    SELECT product_id, 'LOW_STOCK' AS alert_type, alert_no, alert_msg, created_at, is_resolved, resolved_at
    FROM low_stock_alert_history
    UNION ALL
    SELECT product_id, alert_type, row_number() OVER (PARTITION BY product_id ORDER BY created_at, review_id, order_id),
           alert_msg, created_at, is_resolved, NULL
    FROM negative_review_alerts
)

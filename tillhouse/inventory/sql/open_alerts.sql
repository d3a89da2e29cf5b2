-- uses: low_stock_alert_history, negative_review_alerts, product_catalog
SELECT product_id, alert_type, category, count(*) AS open_count, min(created_at) AS oldest_at,
       max(created_at) AS newest_at
FROM (
    SELECT product_id, 'LOW_STOCK' AS alert_type, created_at, is_resolved FROM low_stock_alert_history
    UNION ALL SELECT product_id, alert_type, created_at, is_resolved FROM negative_review_alerts
)
LEFT JOIN product_catalog USING (product_id)
WHERE NOT is_resolved
GROUP BY product_id, alert_type, category

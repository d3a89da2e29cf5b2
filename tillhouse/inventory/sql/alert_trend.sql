-- uses: low_stock_alert_history, negative_review_alerts
SELECT strftime(created_at, '%Y-%m') AS month, alert_type, count(*) AS alert_count,
       count(*) FILTER (is_resolved) AS resolved_count,
       round(100 * resolved_count / alert_count + 1e-9, 2) AS resolution_rate_pct
FROM (
    SELECT created_at, 'LOW_STOCK' AS alert_type, is_resolved FROM low_stock_alert_history
    UNION ALL SELECT created_at, alert_type, is_resolved FROM negative_review_alerts
)
GROUP BY 1, 2

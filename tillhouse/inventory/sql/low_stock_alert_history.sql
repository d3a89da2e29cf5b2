-- uses: applied_moves
WITH raised (product_id, step, alert_msg, created_at) AS (
    SELECT product_id, 0, printf('Initial stock %d is at or below safety level %d', stock_qty, safety_stock), last_updated
    FROM inventory WHERE stock_qty <= safety_stock
    UNION ALL
    SELECT product_id, step, printf('Stock dropped to %d (safety: %d)', new_stock, safety_stock), requested_at
    FROM applied_moves WHERE old_stock > safety_stock AND new_stock <= safety_stock
)
SELECT raised.product_id, row_number() OVER (PARTITION BY raised.product_id ORDER BY raised.step) AS alert_no,
       alert_msg, created_at, count(later.step) > 0 AS is_resolved, min(later.requested_at) AS resolved_at
FROM raised
LEFT JOIN applied_moves later
    ON later.product_id = raised.product_id AND later.step > raised.step AND later.request_type LIKE '%RESTOCK'
GROUP BY raised.product_id, raised.step, alert_msg, created_at

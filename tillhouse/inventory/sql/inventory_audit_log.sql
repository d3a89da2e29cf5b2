-- uses: applied_moves
WITH entries (product_id, step, request_id, change_type, old_stock, new_stock, reference_id, created_at) AS (
    SELECT product_id, 0, NULL, 'INIT', 0, stock_qty, NULL, last_updated FROM inventory
    UNION ALL
    SELECT product_id, 2 * step, request_id, ['ORDER', 'ADJUST', 'RESTOCK'][sign(wanted) + 2],
           old_stock, new_stock, NULL, requested_at
    FROM applied_moves
    UNION ALL
    SELECT product_id, 2 * step + 1, request_id, 'ADJUST', old_stock, new_stock, reason[:32], requested_at
    FROM applied_moves WHERE request_type = 'ADJUST'
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY step) AS entry_no, request_id, change_type,
       new_stock - old_stock AS change_qty, old_stock, new_stock, reference_id, created_at
FROM entries

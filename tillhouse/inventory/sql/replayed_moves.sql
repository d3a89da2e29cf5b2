-- uses: stock_moves
-- Replays three selections of the requests, one step at a time.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY selection, product_id ORDER BY requested_at, request_id, entry_no) AS step
    FROM (
        SELECT 'all' AS selection, * FROM stock_moves
        UNION ALL SELECT 'in time', * FROM stock_moves WHERE in_time
        UNION ALL SELECT 'adjustments', * FROM stock_moves WHERE request_type = 'ADJUST'
    )
), walk (selection, product_id, step, old_stock) AS (
    SELECT selection, product_id, step, stock_qty::BIGINT FROM steps WHERE step = 1
    UNION ALL
    SELECT selection, product_id, step + 1, CASE WHEN old_stock + wanted >= 0 THEN old_stock + wanted ELSE old_stock END
    FROM walk JOIN steps USING (selection, product_id, step)
)
SELECT *, coalesce(old_stock + wanted >= 0, false) AS applied, old_stock + if(applied, wanted, 0) AS new_stock
FROM steps LEFT JOIN walk USING (selection, product_id, step)

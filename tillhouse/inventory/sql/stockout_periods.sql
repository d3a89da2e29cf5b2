-- uses: replayed_moves, applied_moves
WITH starts (product_id, first_step, started_at) AS (
    SELECT product_id, 0, NULL FROM inventory WHERE stock_qty = 0
    UNION ALL SELECT product_id, step, requested_at FROM applied_moves WHERE old_stock > 0 AND new_stock = 0
), spells AS (
    SELECT starts.*, min(step) AS last_step, min(requested_at) AS ended_at
    FROM starts LEFT JOIN applied_moves rise ON rise.product_id = starts.product_id AND step > first_step AND wanted > 0
    GROUP BY ALL
)
SELECT spells.product_id, row_number() OVER (PARTITION BY spells.product_id ORDER BY first_step) AS period_no,
       started_at, ended_at, count(step) AS lost_orders, coalesce(sum(price), 0)::DECIMAL(18,2) AS lost_revenue
FROM spells
LEFT JOIN (FROM replayed_moves WHERE selection = 'all' AND request_type = 'ORDER' AND wanted = -1) lost
    ON lost.product_id = spells.product_id AND step > first_step AND step < coalesce(last_step, step + 1)
GROUP BY spells.product_id, first_step, started_at, ended_at

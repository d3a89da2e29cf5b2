-- uses: applied_moves
SELECT product_id, inventory.stock_qty::BIGINT AS opening_stock,
       count(*) FILTER (request_type = 'ORDER') AS units_ordered,
       coalesce(sum(wanted) FILTER (request_type LIKE '%RESTOCK'), 0)::BIGINT AS units_restocked,
       coalesce(sum(wanted) FILTER (request_type = 'ADJUST'), 0)::BIGINT AS net_adjusted,
       coalesce(arg_max(new_stock, step), inventory.stock_qty) AS closing_stock,
       coalesce(arg_max(requested_at, step) FILTER (wanted <> 0), inventory.last_updated) AS last_updated
FROM inventory LEFT JOIN applied_moves USING (product_id)
GROUP BY product_id, inventory.stock_qty, inventory.last_updated

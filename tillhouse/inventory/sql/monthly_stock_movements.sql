-- uses: applied_moves
SELECT product_id, strftime(requested_at, '%Y-%m') AS month, arg_min(old_stock, step) AS opening_stock,
       count(*) FILTER (request_type = 'ORDER') AS units_ordered,
       coalesce(sum(wanted) FILTER (request_type LIKE '%RESTOCK'), 0)::BIGINT AS units_restocked,
       coalesce(sum(wanted) FILTER (request_type = 'ADJUST'), 0)::BIGINT AS net_adjusted,
       arg_max(new_stock, step) AS closing_stock, least(opening_stock, min(new_stock)) AS lowest_stock
FROM applied_moves
GROUP BY 1, 2

SELECT product_id, stock_qty::BIGINT AS old_stock,
       count(*) FILTER (quantity > 0) AS restock_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_added,
       count(request_id) - restock_count AS refused_count,
       old_stock + units_added AS new_stock,
       CASE WHEN stock_qty > safety_stock THEN 'none' WHEN restock_count > 0 THEN 'resolved' ELSE 'open' END AS alert_state,
       min(requested_at) FILTER (quantity > 0 AND stock_qty <= safety_stock) AS resolved_at
FROM inventory LEFT JOIN (SELECT DISTINCT * FROM stock_requests WHERE request_type = 'RESTOCK') USING (product_id)
GROUP BY product_id, stock_qty, safety_stock

-- uses: stream_stock_ledger
SELECT CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock <= safety_stock THEN 'Low Stock'
            WHEN stock - safety_stock <= safety_stock THEN 'Warning' ELSE 'Healthy' END AS stock_status,
       count(*) AS product_count, sum(stock)::BIGINT AS total_stock
FROM (
    SELECT safety_stock, coalesce(arg_max(new_stock, change_no), stock_qty) AS stock
    FROM inventory LEFT JOIN stream_stock_ledger USING (product_id)
    GROUP BY product_id, stock_qty, safety_stock
)
GROUP BY stock_status

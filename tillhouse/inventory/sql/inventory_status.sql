-- uses: product_catalog
SELECT product_id, category, stock_qty, safety_stock, stock_qty::BIGINT - safety_stock AS surplus,
       CASE WHEN stock_qty = 0 THEN 'Out of Stock' WHEN surplus <= 0 THEN 'Low Stock'
            WHEN surplus <= safety_stock THEN 'Warning' ELSE 'Healthy' END AS stock_status,
       last_updated
FROM inventory LEFT JOIN product_catalog USING (product_id)

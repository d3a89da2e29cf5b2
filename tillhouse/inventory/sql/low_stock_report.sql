-- uses: inventory_status
SELECT product_id, row_number() OVER (ORDER BY surplus, product_id) AS rank, category, stock_qty, safety_stock, surplus, last_updated
FROM inventory_status SEMI JOIN products USING (product_id)
WHERE surplus <= 0

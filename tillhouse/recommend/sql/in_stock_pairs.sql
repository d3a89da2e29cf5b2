-- uses: product_pair_rules
WITH stocked AS (SELECT product_id, stock_qty AS stock, safety_stock AS safety FROM inventory WHERE stock > safety)
SELECT rules.*, x.stock AS stock_a, x.safety AS safety_a, y.stock AS stock_b, y.safety AS safety_b
FROM product_pair_rules rules
JOIN stocked x ON x.product_id = product_a
JOIN stocked y ON y.product_id = product_b

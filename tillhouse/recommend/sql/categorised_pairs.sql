-- uses: product_pair_rules, product_catalog
SELECT rules.*, x.category AS cat_a, y.category AS cat_b
FROM product_pair_rules rules
JOIN product_catalog x ON x.product_id = product_a
JOIN product_catalog y ON y.product_id = product_b

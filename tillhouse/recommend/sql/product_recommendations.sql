-- uses: product_pair_rules, product_catalog
SELECT product_a AS product_id,
       row_number() OVER (PARTITION BY product_a ORDER BY lift DESC, co_purchase_count DESC, product_b)::INT AS rank,
       product_b AS recommended_product_id, category, co_purchase_count, confidence_pct, support_pct, lift
FROM product_pair_rules JOIN product_catalog ON product_catalog.product_id = product_b
QUALIFY rank <= 10

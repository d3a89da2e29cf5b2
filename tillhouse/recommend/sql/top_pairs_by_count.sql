-- uses: categorised_pairs
SELECT product_a, product_b, row_number() OVER (ORDER BY co_purchase_count DESC, product_a, product_b)::INT AS rank,
       cat_a, cat_b, co_purchase_count, confidence_pct
FROM categorised_pairs
QUALIFY rank <= 20

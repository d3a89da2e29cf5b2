-- uses: categorised_pairs
SELECT * EXCLUDE (cat_a, cat_b), row_number() OVER (ORDER BY lift DESC, product_a, product_b)::INT AS rank,
       cat_a, cat_b, product_a[:8] || '... + ' || product_b[:8] || '...' AS pair_label
FROM categorised_pairs
QUALIFY rank <= 20

-- uses: pair_counts, well_reviewed_pairs, in_stock_pairs
WITH sellable AS (
    SELECT pair_counts.*, lift
    FROM pair_counts
    JOIN in_stock_pairs USING (product_a, product_b)
    SEMI JOIN well_reviewed_pairs USING (product_a, product_b)
), directed (product_id, suggested, orders, co_purchase_count, lift) AS (
    SELECT product_a, product_b, orders_a, co_purchase_count, lift FROM sellable
    UNION ALL SELECT product_b, product_a, orders_b, co_purchase_count, lift FROM sellable
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, co_purchase_count DESC, suggested)::INT AS rank,
       suggested AS recommended_product_id, co_purchase_count,
       round(100 * co_purchase_count / orders + 1e-9, 2) AS confidence_pct, lift
FROM directed
QUALIFY rank <= 10

-- uses: pair_counts
SELECT product_a, product_b, co_purchase_count,
       round(100 * co_purchase_count / orders_a + 1e-9, 2) AS confidence_pct,
       round(100 * co_purchase_count / baskets + 1e-11, 4) AS support_pct,
       round(co_purchase_count * baskets / (orders_a * orders_b) + 1e-11, 4) AS lift
FROM (SELECT *, (SELECT count(DISTINCT order_id) FROM order_items) AS baskets FROM pair_counts)

-- uses: category_cross_sell
WITH chosen AS (
    SELECT category_a FROM category_cross_sell GROUP BY category_a ORDER BY sum(co_purchase_count) DESC, category_a LIMIT 15
)
SELECT category_a, category_b, coalesce(co_purchase_count, 0) AS co_purchase_count
FROM (SELECT x.category_a, y.category_a AS category_b FROM chosen x, chosen y)
LEFT JOIN category_cross_sell USING (category_a, category_b)

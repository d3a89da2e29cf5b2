-- uses: product_catalog
WITH held AS (SELECT DISTINCT order_id, category FROM order_items JOIN product_catalog USING (product_id))
SELECT x.category AS category_a, y.category AS category_b, count(*) AS co_purchase_count,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY x.category) + 1e-9, 2) AS pct_of_category_a
FROM held x JOIN held y USING (order_id)
WHERE x.category <> y.category
GROUP BY x.category, y.category

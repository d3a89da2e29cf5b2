-- uses: valid_items, product_catalog
SELECT product_id, row_number() OVER (ORDER BY sum(price) DESC, product_id)::INT AS rank, category,
       count(DISTINCT order_id) AS order_count,
       sum(price)::DECIMAL(18,2) AS total_revenue,
       round(avg(price) + 1e-9, 2)::DECIMAL(18,2) AS avg_price
FROM valid_items JOIN product_catalog USING (product_id)
GROUP BY product_id, category
QUALIFY rank <= 10

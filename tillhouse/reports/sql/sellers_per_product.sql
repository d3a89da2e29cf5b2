-- uses: valid_items
SELECT product_id, count(DISTINCT seller_id) AS seller_count, count(*) AS units,
       min(price) AS min_price, max(price) AS max_price,
       first(seller_id ORDER BY sold DESC, seller_id) AS top_seller_id, max(sold) AS top_seller_units
FROM (SELECT *, count(*) OVER (PARTITION BY product_id, seller_id) AS sold FROM valid_items)
GROUP BY product_id

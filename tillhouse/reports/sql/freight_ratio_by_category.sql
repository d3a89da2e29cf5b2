-- uses: valid_items, product_catalog
SELECT category,
       count(*) AS item_count,
       sum(price)::DECIMAL(18,2) AS total_price,
       sum(freight_value)::DECIMAL(18,2) AS total_freight,
       sum(freight_value)::DOUBLE / nullif(sum(price), 0)::DOUBLE AS freight_ratio,
       count(*) FILTER (freight_value > price) AS freight_above_price
FROM valid_items LEFT JOIN product_catalog USING (product_id)
GROUP BY category

-- uses: basket_products
WITH twos AS (
    SELECT order_id, [x.product_id, y.product_id] AS ids
    FROM basket_products x JOIN basket_products y USING (order_id)
    WHERE y.product_id > x.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= 5
), threes AS (
    SELECT order_id, list_append(ids, product_id) AS more
    FROM twos JOIN basket_products USING (order_id)
    WHERE product_id > ids[2]
    QUALIFY count(*) OVER (PARTITION BY more) >= 5
), fours AS (
    SELECT order_id, list_append(more, product_id) AS most
    FROM threes JOIN basket_products USING (order_id)
    WHERE product_id > more[3]
    QUALIFY count(*) OVER (PARTITION BY most) >= 5
)
SELECT array_to_string(ids, ',') AS product_set, len(ids)::INT AS set_size, count(*) AS order_count,
       round(100 * count(*) / (SELECT count(DISTINCT order_id) FROM order_items) + 1e-11, 4) AS support_pct
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids

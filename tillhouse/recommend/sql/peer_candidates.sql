-- uses: product_catalog
WITH bought AS (
    SELECT customer_unique_id AS person, product_id, count(*) AS units
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
    GROUP BY ALL
), peers AS (
    SELECT DISTINCT own.person, other.person AS peer FROM bought own JOIN bought other USING (product_id)
), offered AS (
    SELECT peers.person, product_id, count(*) AS co_customer_count, round(avg(units) + 1e-9, 2) AS avg_peer_purchase
    FROM peers JOIN bought ON bought.person = peer
    GROUP BY ALL
)
SELECT person AS customer_unique_id,
       row_number() OVER (PARTITION BY person ORDER BY co_customer_count DESC, product_id)::INT AS rank,
       product_id, category, co_customer_count, avg_peer_purchase
FROM offered ANTI JOIN bought USING (person, product_id) JOIN product_catalog USING (product_id)

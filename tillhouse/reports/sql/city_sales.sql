-- uses: delivered_items
SELECT state, city_key,
       first(spelling ORDER BY orders DESC, spelling) AS city,
       count(*) AS spelling_count,
       sum(orders)::BIGINT AS order_count,
       sum(amount)::DECIMAL(18,2) AS total_revenue
FROM (
    SELECT customer_state AS state, customer_city AS spelling,
           rtrim(strip_accents(lower(customer_city)), ' ') AS city_key,
           count(DISTINCT order_id) AS orders, sum(price + freight_value) AS amount
    FROM delivered_items JOIN customers USING (customer_id)
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY ALL
)
GROUP BY state, city_key

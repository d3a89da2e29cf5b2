-- uses: delivered_items, zip_centres
SELECT seller_state, customer_state, count(*) AS shipments, sum(freight)::DECIMAL(18,2) AS total_freight,
       avg(shipping_days) AS avg_shipping_days, count(km) AS located_shipments, avg(km) AS avg_km
FROM (
    SELECT order_id, seller_id, seller_state, customer_state, shipping_days, sum(freight_value) AS freight,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
    FROM delivered_items
    JOIN customers USING (customer_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN zip_centres a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zip_centres b ON b.zip = customer_zip_code_prefix
    WHERE shipping_days IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

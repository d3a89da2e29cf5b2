-- uses: request_entries
SELECT *,
       CASE WHEN request_type = 'ORDER' AND known_customer AND known_seller AND price >= 0 AND freight_value >= 0 THEN -1
            WHEN request_type IN ('RESTOCK', 'BULK_RESTOCK') AND quantity > 0 AND entry_no <= 10 THEN quantity
            WHEN request_type = 'ADJUST' THEN quantity
       END::BIGINT AS wanted,
       received_at <= requested_at + INTERVAL 24 HOURS AS in_time
FROM (
    SELECT *,
           coalesce(customer_id IN (SELECT customer_id FROM customers), false) AS known_customer,
           coalesce(seller_id IN (SELECT seller_id FROM sellers), false) AS known_seller
    FROM request_entries
)
LEFT JOIN inventory USING (product_id)

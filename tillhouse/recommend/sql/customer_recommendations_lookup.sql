-- uses: peer_candidates
SELECT * FROM peer_candidates
WHERE rank <= 10 AND customer_unique_id = (
    SELECT customer_unique_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
    GROUP BY customer_unique_id
    ORDER BY count(DISTINCT order_id) DESC, customer_unique_id
    LIMIT 1
)

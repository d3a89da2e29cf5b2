-- uses: valid_items, timed_orders
SELECT * FROM valid_items JOIN timed_orders USING (order_id) WHERE order_status = 'delivered'

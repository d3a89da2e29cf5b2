-- uses: replayed_moves
SELECT request_id, product_id,
       CASE WHEN applied THEN 'placed'
            WHEN NOT known_customer THEN 'unknown_customer'
            WHEN old_stock IS NULL THEN 'unknown_product'
            WHEN old_stock < 1 THEN 'insufficient_stock'
            WHEN price >= 0 AND freight_value >= 0 THEN 'unknown_seller'
            ELSE 'bad_amount' END AS outcome,
       if(applied, md5('request ' || request_id), NULL) AS order_id,
       if(applied, 'created', NULL) AS order_status,
       if(applied, requested_at + INTERVAL 14 DAYS, NULL) AS estimated_delivery,
       if(applied, requested_at + INTERVAL 3 DAYS, NULL) AS shipping_limit,
       if(applied, new_stock, NULL) AS stock_after
FROM replayed_moves
WHERE selection = 'all' AND request_type = 'ORDER'

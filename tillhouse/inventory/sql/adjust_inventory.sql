-- uses: replayed_moves
SELECT request_id, product_id, quantity,
       CASE WHEN applied THEN 'applied' WHEN old_stock IS NULL THEN 'unknown_product'
            WHEN quantity IS NULL THEN 'bad_quantity' ELSE 'negative_stock' END AS outcome,
       old_stock, new_stock, if(applied, reason[:32], NULL) AS reference_id
FROM replayed_moves
WHERE selection = 'adjustments'

-- uses: replayed_moves
SELECT request_id, product_id, requested_at AS created_at,
       printf('Stock dropped to %d (safety: %d)', new_stock, safety_stock) AS alert_msg
FROM replayed_moves
WHERE selection = 'in time' AND old_stock > safety_stock AND new_stock <= safety_stock

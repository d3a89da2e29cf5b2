-- uses: replayed_moves
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY step) AS change_no,
       request_id, request_type, wanted AS change_qty, new_stock
FROM replayed_moves
WHERE selection = 'in time' AND applied

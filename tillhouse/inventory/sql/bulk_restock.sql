-- uses: request_entries
WITH judged AS (
    SELECT *,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' WHEN entry_no > 10 THEN 'over_limit'
                WHEN product_id IS NULL THEN 'blank' WHEN stock_qty IS NULL THEN 'unknown_product'
                ELSE 'restocked' END AS outcome,
           if(outcome = 'restocked', quantity, 0) AS units_added
    FROM request_entries LEFT JOIN inventory USING (product_id)
    WHERE request_type = 'BULK_RESTOCK'
)
SELECT request_id, entry_no, product_id, outcome, units_added,
       if(outcome = 'restocked',
          stock_qty + sum(units_added) OVER (PARTITION BY product_id ORDER BY requested_at, request_id, entry_no),
          NULL)::BIGINT AS stock_after
FROM judged

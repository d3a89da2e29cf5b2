-- uses: applied_moves, inventory_close
WITH counts AS (SELECT DISTINCT * FROM stock_counts), screened AS (
    SELECT counts.*, closing_stock,
           CASE WHEN closing_stock IS NULL THEN 'unknown_product'
                WHEN counted_qty IS NULL OR counted_qty < 0 THEN 'bad_quantity'
                WHEN EXISTS (
                    FROM counts later
                    WHERE later.product_id = counts.product_id AND later.counted_qty >= 0
                      AND (later.counted_at, later.count_id) > (counts.counted_at, counts.count_id)
                ) THEN 'superseded' END AS refusal,
           opening_stock + (
               SELECT coalesce(sum(wanted), 0)::BIGINT FROM applied_moves moves
               WHERE moves.product_id = counts.product_id AND moves.requested_at <= counts.counted_at
           ) AS stock_then
    FROM counts LEFT JOIN inventory_close USING (product_id)
), compared AS (
    SELECT *, if(refusal IS NULL, stock_then, NULL) AS book_qty, counted_qty - book_qty AS difference,
           if(refusal IS NULL, closing_stock, NULL) AS old_stock,
           CASE WHEN refusal IS NOT NULL THEN refusal WHEN difference = 0 THEN 'matched'
                WHEN old_stock + difference < 0 THEN 'negative_stock' ELSE 'posted' END AS outcome
    FROM screened
)
SELECT count_id, product_id, counted_qty, outcome, book_qty, difference, old_stock,
       old_stock + if(outcome = 'posted', difference, 0) AS new_stock,
       coalesce(old_stock > safety_stock AND new_stock <= safety_stock, false) AS raises_alert
FROM compared LEFT JOIN inventory USING (product_id)

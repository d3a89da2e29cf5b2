WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shipping_limit_date NULLS LAST, order_id, order_item_id) AS place
    FROM order_items LEFT JOIN inventory USING (product_id)
)
SELECT order_id, order_item_id, product_id,
       CASE WHEN stock_qty IS NULL THEN 'unknown_product' WHEN place <= stock_qty THEN 'accepted'
            ELSE 'insufficient_stock' END AS outcome,
       stock_qty - count(*) FILTER (place <= stock_qty) OVER (PARTITION BY product_id ORDER BY place) AS stock_after,
       outcome = 'accepted' AND stock_after + 1 > safety_stock AND stock_after <= safety_stock AS raises_alert
FROM queue

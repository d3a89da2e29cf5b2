-- uses: valid_items
SELECT order_id, coalesce(cost, 0)::DECIMAL(18,2) AS order_total, coalesce(paid, 0)::DECIMAL(18,2) AS paid_total,
       (paid_total - order_total)::DECIMAL(18,2) AS difference,
       CASE WHEN cost IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > cost THEN 'overpaid' WHEN paid < cost THEN 'underpaid' ELSE 'balanced' END AS status
FROM (SELECT order_id, sum(price + freight_value) AS cost FROM valid_items GROUP BY order_id)
FULL JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments WHERE payment_value >= 0 GROUP BY order_id)
USING (order_id)

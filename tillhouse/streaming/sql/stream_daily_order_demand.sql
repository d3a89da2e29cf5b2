-- uses: product_catalog
SELECT requested_at::DATE AS request_date, category, count(*) AS order_requests,
       sum(price + freight_value)::DECIMAL(18,2) AS requested_amount
FROM (SELECT DISTINCT * FROM stock_requests) LEFT JOIN product_catalog USING (product_id)
WHERE request_type = 'ORDER' AND price >= 0 AND freight_value >= 0 AND received_at <= requested_at + INTERVAL 24 HOURS
GROUP BY ALL

SELECT received_at::DATE AS received_date, request_type, count(*) AS rows_read,
       count(*) - count(DISTINCT request_id) AS repeats,
       count(DISTINCT request_id) FILTER (received_at > requested_at + INTERVAL 24 HOURS) AS late,
       count(DISTINCT request_id) FILTER (received_at <= requested_at + INTERVAL 24 HOURS) AS passed
FROM stock_requests
GROUP BY ALL

-- uses: inventory_status
SELECT stock_status, count(*) AS product_count, round(100 * count(*) / sum(count(*)) OVER () + 1e-9, 2) AS pct
FROM inventory_status
GROUP BY stock_status

-- The tiny term makes an exact tie round upwards although the quotient is a double.
SELECT order_status, count(*) AS order_count, round(100 * count(*) / sum(count(*)) OVER () + 1e-9, 2) AS pct
FROM shop_orders
GROUP BY order_status

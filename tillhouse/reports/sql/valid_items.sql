SELECT * FROM order_items WHERE price >= 0 AND freight_value >= 0

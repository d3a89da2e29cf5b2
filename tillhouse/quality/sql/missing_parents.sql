WITH orphans (child_table, child_column, missing_value) AS (
    SELECT 'products', 'product_category_name', product_category_name
    FROM products ANTI JOIN category_translation USING (product_category_name)
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'inventory', 'product_id', product_id FROM inventory ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items ANTI JOIN sellers USING (seller_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL

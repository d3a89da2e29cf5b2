-- uses: category_cross_sell
SELECT * FROM category_cross_sell ORDER BY co_purchase_count DESC, category_a, category_b LIMIT 20

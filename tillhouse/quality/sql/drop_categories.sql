SELECT product_id, old_category, if(changed, NULL, old_category) AS new_category, changed
FROM (
    SELECT product_id, product_category_name AS old_category,
           coalesce(starts_with(product_category_name_english, 'hobby_'), false) AS changed
    FROM products LEFT JOIN category_translation USING (product_category_name)
)

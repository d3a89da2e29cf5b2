-- uses: category_sales
SELECT category_en, row_number() OVER (ORDER BY total_revenue DESC, category_en)::INT AS rank,
       order_count, item_count, total_revenue, avg_price
FROM category_sales
WHERE category_en IS NOT NULL
QUALIFY rank <= 10

-- uses: inventory_turnover
SELECT side, rank::INT AS rank, product_id, category, current_stock, total_units_sold, turnover_ratio, movement_class
FROM (
    SELECT 'fastest' AS side, row_number() OVER (ORDER BY turnover_ratio DESC, product_id) AS rank, *
    FROM inventory_turnover WHERE turnover_ratio IS NOT NULL
    UNION ALL
    SELECT 'slowest', row_number() OVER (ORDER BY turnover_ratio NULLS FIRST, product_id), * FROM inventory_turnover
)
WHERE rank <= 10

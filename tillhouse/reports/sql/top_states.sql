-- uses: state_sales_ranking
SELECT * FROM state_sales_ranking WHERE rank <= 10

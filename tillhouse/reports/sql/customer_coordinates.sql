-- uses: zip_centres
SELECT customer_id, customer_zip_code_prefix, coalesce(points, 0) AS point_count, lat, lng
FROM customers LEFT JOIN zip_centres ON zip = customer_zip_code_prefix

SELECT * EXCLUDE (entries, product_id),
       unnest(generate_series(1, len(entries)))::INT AS entry_no,
       unnest(entries) AS product_id
FROM (
    SELECT DISTINCT *,
           CASE WHEN request_type = 'BULK_RESTOCK'
                THEN [nullif(trim(entry, ' '), '') FOR entry IN string_split(coalesce(product_id_list, ''), ',')]
                ELSE [product_id] END AS entries
    FROM stock_requests
)

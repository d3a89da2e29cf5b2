-- uses: pair_counts
WITH RECURSIVE links (product_id, partner) AS (
    SELECT product_a, product_b FROM pair_counts UNION ALL SELECT product_b, product_a FROM pair_counts
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT reach.product_id, partner FROM reach JOIN links ON links.product_id = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size, partner_count
FROM reach JOIN (SELECT product_id, count(*) AS partner_count FROM links GROUP BY product_id) USING (product_id)
GROUP BY product_id, partner_count

-- uses: buyer_measures
SELECT *, concat(r_score, f_score, m_score) AS rfm_segment
FROM (
    SELECT *,
           ntile(5) OVER (ORDER BY recency DESC, customer_unique_id)::INT AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_unique_id)::INT AS f_score,
           ntile(5) OVER (ORDER BY monetary, customer_unique_id)::INT AS m_score
    FROM buyer_measures
)

-- uses: customer_rfm
SELECT ['Lost', 'At Risk', 'Potential', 'Loyal', 'Champions'][r_score] AS segment_label,
       count(*) AS customer_count,
       round(avg(monetary) + 1e-9, 2)::DECIMAL(18,2) AS avg_monetary
FROM customer_rfm
GROUP BY r_score

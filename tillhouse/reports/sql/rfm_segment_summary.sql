-- uses: customer_rfm
SELECT rfm_segment,
       count(*) AS customer_count,
       round(avg(monetary) + 1e-9, 2)::DECIMAL(18,2) AS avg_monetary,
       round(avg(frequency) + 1e-9, 1) AS avg_frequency,
       round(avg(recency) + 1e-9, 1) AS avg_recency,
       ['Lost Customers', 'At Risk', 'Potential Loyalists', 'Loyal Customers', 'Champions'][min(r_score)] AS segment_label
FROM customer_rfm
GROUP BY rfm_segment

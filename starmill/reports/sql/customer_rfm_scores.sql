-- Recency, frequency and money of each buying customer, scored from 1 to 5.
-- uses: document_sales
WITH habits AS (
    SELECT card_code, ((SELECT max(date) FROM document_sales) - max(date) FILTER (quantity > 0))::INT AS recency_days,
           count(DISTINCT date) FILTER (quantity > 0) AS buying_days, round(coalesce(sum(doct_total_fc), 0), 4) AS usd
    FROM document_sales GROUP BY card_code HAVING buying_days > 0
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY buying_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY usd) - 1) // count(*) OVER ())::INT AS m_score
FROM habits

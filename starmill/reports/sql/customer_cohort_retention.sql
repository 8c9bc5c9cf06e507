-- The buyers of each first-purchase month in the months after it.
-- uses: document_sales
WITH purchases AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY card_code))::DATE AS cohort FROM document_sales WHERE quantity > 0
)
SELECT cohort, date_diff('month', cohort, date)::INT AS months_since, count(DISTINCT card_code) AS buyers, cohort_size,
       buyers / cohort_size AS retention, coalesce(sum(doct_total_fc), 0) AS usd
FROM purchases JOIN (SELECT cohort, count(DISTINCT card_code) AS cohort_size FROM purchases GROUP BY cohort) USING (cohort)
GROUP BY cohort, months_since, cohort_size

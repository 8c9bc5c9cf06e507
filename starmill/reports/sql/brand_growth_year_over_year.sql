-- Each brand's sales in every month, against a year before.
-- uses: document_sales
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS first_day FROM document_sales
),
sold AS (
    SELECT brand, date_trunc('month', date) AS first_day, sum(doct_total_fc) AS amount FROM document_sales GROUP BY ALL
),
filled AS (
    SELECT brand, first_day, year(first_day)::INT AS year, month(first_day)::INT AS number_month,
           round(coalesce(amount, 0), 4) AS usd
    FROM (SELECT DISTINCT brand FROM sold) JOIN months ON true LEFT JOIN sold USING (brand, first_day)
)
SELECT brand, year, number_month, usd, sum(usd) OVER (PARTITION BY brand, year ORDER BY first_day) AS year_to_date,
       lag(usd, 12) OVER (PARTITION BY brand ORDER BY first_day) AS prior_usd,
       CASE WHEN prior_usd > 0 THEN usd / prior_usd - 1 END AS growth
FROM filled

-- Each brand's monthly sales at the mean rate of a year before.
-- uses: document_sales, daily_rates
SELECT year, number_month, brand, coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc, prior_rate,
       usd * prior_rate AS crc_constant, crc - crc_constant AS rate_effect
FROM document_sales
LEFT JOIN (SELECT year + 1 AS year, number_month, avg(tipo_cambio) AS prior_rate FROM daily_rates GROUP BY ALL)
    USING (year, number_month)
GROUP BY year, number_month, brand, prior_rate

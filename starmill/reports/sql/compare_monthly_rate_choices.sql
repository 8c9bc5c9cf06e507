-- Each month's summary sales in colones under five choices of rate.
-- uses: read_monthly_sales, daily_rates
SELECT year, number_month, count(*)::INT AS rate_days, min(date) AS first_date, usd,
       usd * first(tipo_cambio ORDER BY date) AS crc_first, usd * last(tipo_cambio ORDER BY date) AS crc_last,
       usd * avg(tipo_cambio) AS crc_mean, usd * min(tipo_cambio) AS crc_low, usd * max(tipo_cambio) AS crc_high
FROM (SELECT year, number_month, sum(quantity * price) AS usd FROM read_monthly_sales WHERE status = 'valid' GROUP BY ALL)
JOIN daily_rates USING (year, number_month)
GROUP BY year, number_month, usd

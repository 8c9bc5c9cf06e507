-- The dates whose rate is more than a tenth away from their month's median, with the sales valued at it.
-- uses: daily_rates, load_warehouse
SELECT date, tipo_cambio, usual_rate, count(item_code) AS facts, coalesce(sum(doct_total_fc), 0) AS usd,
       usd * (tipo_cambio - usual_rate) AS crc_misstated
FROM (SELECT *, median(tipo_cambio) OVER (PARTITION BY year, number_month) AS usual_rate FROM daily_rates)
LEFT JOIN load_warehouse USING (date)
WHERE abs(tipo_cambio - usual_rate) > abs(usual_rate) * 0.1
GROUP BY date, tipo_cambio, usual_rate

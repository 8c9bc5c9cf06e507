-- Every day between the first and the last rate, with the latest rate known on it.
-- uses: daily_rates
SELECT days.date, rates.date AS rate_date, tipo_cambio, (days.date - rates.date)::INT AS age_days
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily_rates) days
ASOF JOIN daily_rates rates ON days.date >= rates.date

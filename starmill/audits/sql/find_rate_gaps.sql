-- Each run of days without a rate, with the lines that are refused for that reason alone.
-- uses: daily_rates, quarantine_document_lines
WITH waiting AS (FROM quarantine_document_lines WHERE reason = 'no_date'),
known AS (SELECT date FROM daily_rates UNION ALL SELECT doc_date FROM waiting),
edges AS (SELECT date FROM daily_rates UNION ALL SELECT unnest([min(date) - 1, max(date) + 1]) FROM known),
gaps AS (SELECT date + 1 AS first_day, lead(date) OVER (ORDER BY date) - 1 AS last_day FROM edges)
SELECT first_day, last_day, (last_day - first_day + 1)::INT AS days, count(reason) AS lines, coalesce(sum(usd), 0) AS usd
FROM gaps LEFT JOIN waiting ON doc_date BETWEEN first_day AND last_day
WHERE first_day <= last_day
GROUP BY ALL

-- The open invoices of each day from 2023 to 2025, by customer zone.
-- uses: all_headers, load_customer_dimension
SELECT date, zone, count(*) AS open_invoices, round(coalesce(sum(doc_total_fc), 0), 4) AS open_usd
FROM all_headers
JOIN load_customer_dimension USING (card_code)
JOIN (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date)
    ON doc_date <= date AND date < doc_due_date
WHERE kind = 'invoice'
GROUP BY ALL

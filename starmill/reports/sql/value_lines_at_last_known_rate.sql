-- The lines refused for their date, valued at the latest earlier rate.
-- uses: quarantine_document_lines, daily_rates
SELECT kind, doc_entry, doc_date, item_code, usd, date AS rate_date, tipo_cambio, usd * tipo_cambio AS crc
FROM (FROM quarantine_document_lines WHERE reason = 'no_date') ASOF LEFT JOIN daily_rates ON doc_date > date

-- Each invoice's gain in colones between posting and due date.
-- uses: all_headers, fill_rate_calendar
SELECT doc_entry, card_code, doc_total_fc, posted.tipo_cambio AS posting_rate, due.tipo_cambio AS due_rate,
       doc_total_fc * (due_rate - posting_rate) AS gain_crc
FROM all_headers
LEFT JOIN fill_rate_calendar posted ON posted.date = doc_date
LEFT JOIN fill_rate_calendar due ON due.date = doc_due_date
WHERE kind = 'invoice'

-- The lines that have a header, those of credit notes negated.
-- uses: all_headers, all_lines
SELECT kind, doc_entry, doc_date, card_code, slp_code, item_code,
       quantity * direction AS quantity, price, line_total * direction AS line_total, quantity * direction * price AS usd
FROM (SELECT *, if(kind = 'credit', -1, 1) AS direction FROM all_lines) JOIN all_headers USING (kind, doc_entry)

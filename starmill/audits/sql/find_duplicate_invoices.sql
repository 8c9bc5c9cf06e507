-- The invoices with the same customer, date and lines as one with a lower number.
-- uses: all_lines
WITH contents AS (
    SELECT doc_entry, card_code, doc_date, count(*) AS line_count, list_sort(list((item_code, quantity, price))) AS content
    FROM invoices JOIN all_lines USING (doc_entry)
    WHERE kind = 'invoice' AND card_code IS NOT NULL AND doc_date IS NOT NULL
    GROUP BY ALL
)
SELECT doc_entry, min(doc_entry) OVER alike AS original_entry, card_code, doc_date, line_count, count(*) OVER alike AS copies
FROM contents
WINDOW alike AS (PARTITION BY card_code, doc_date, content)
QUALIFY doc_entry > original_entry

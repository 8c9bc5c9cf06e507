-- Each credited item with the customer's latest invoice for it.
-- uses: sign_document_lines
WITH credits AS (
    SELECT doc_entry, item_code, card_code, doc_date, coalesce(sum(-quantity), 0) AS credited_quantity
    FROM sign_document_lines WHERE kind = 'credit' AND item_code IS NOT NULL GROUP BY ALL
)
SELECT credit.doc_entry AS credit_entry, credit.item_code, credited_quantity, invoice.doc_entry AS invoice_entry,
       (credit.doc_date - invoice.doc_date)::INT AS days_since
FROM credits credit
LEFT JOIN (FROM sign_document_lines WHERE kind = 'invoice') invoice
    ON invoice.card_code = credit.card_code AND invoice.item_code = credit.item_code AND invoice.doc_date <= credit.doc_date
QUALIFY row_number() OVER (
    PARTITION BY credit.doc_entry, credit.item_code ORDER BY invoice.doc_date DESC, invoice.doc_entry DESC
) = 1

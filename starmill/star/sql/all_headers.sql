-- Invoices and credit notes under a kind, with NaN as null.
SELECT * REPLACE (
    if(isnan(doc_total), NULL, doc_total) AS doc_total, if(isnan(doc_total_fc), NULL, doc_total_fc) AS doc_total_fc
)
FROM (SELECT 'invoice' AS kind, * FROM invoices UNION ALL SELECT 'credit', * FROM credit_notes)

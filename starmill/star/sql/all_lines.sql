-- The lines of invoices and credit notes under a kind, with NaN as null.
SELECT kind, doc_entry, item_code, if(isnan(quantity), NULL, quantity) AS quantity,
       if(isnan(price), NULL, price) AS price, if(isnan(line_total), NULL, line_total) AS line_total
FROM (SELECT 'invoice' AS kind, * FROM invoice_lines UNION ALL SELECT 'credit', * FROM credit_lines)

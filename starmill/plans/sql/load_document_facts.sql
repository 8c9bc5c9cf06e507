-- The facts of invoices and credit notes.
-- uses: document_sales
SELECT date, card_code, item_code, slp_code, quantity, price, doc_total, doct_total_fc FROM document_sales

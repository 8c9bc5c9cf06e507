-- All facts with attributes of their members.
-- uses: document_sales, summary_sales
SELECT date, card_code, item_code, slp_code, quantity, price, doc_total, doct_total_fc, country, zone, brand, slp_name
FROM (FROM document_sales UNION ALL BY NAME FROM summary_sales)

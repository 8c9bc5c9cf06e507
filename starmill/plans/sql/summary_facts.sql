-- The facts of the monthly files.
-- uses: summary_sales
SELECT date, card_code, item_code, slp_code, quantity, price, doc_total, doct_total_fc FROM summary_sales

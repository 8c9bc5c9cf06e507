-- The document lines that find all four dimensions, valued, with their members' attributes.
-- uses: sign_document_lines, daily_rates, load_customer_dimension, load_product_dimension, load_salesperson_dimension
SELECT doc_entry, date, line.card_code, item_code, slp_code, quantity, price,
       usd * tipo_cambio AS doc_total, usd AS doct_total_fc,
       kind, year, quarter, number_month, country, zone, brand, slp_name, gestor
FROM sign_document_lines line
JOIN daily_rates ON date = doc_date
JOIN load_customer_dimension customer ON customer.card_code = line.card_code
JOIN load_product_dimension USING (item_code)
JOIN load_salesperson_dimension USING (slp_code)

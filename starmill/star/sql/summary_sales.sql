-- The valid monthly sales whose month has a rate, valued at its earliest date, with their members' attributes.
-- uses: read_monthly_sales, daily_rates, load_product_dimension, ensure_placeholder_members
SELECT file_id, period_pos, sale_pos, date, 'DUMMY_JSON' AS card_code, item_code, -1::BIGINT AS slp_code,
       trunc(quantity) AS quantity, price, quantity * price * tipo_cambio AS doc_total, quantity * price AS doct_total_fc,
       year, quarter, number_month, id_product IS NULL AS inferred, coalesce(brand, 'Desconocido') AS brand,
       (SELECT country FROM ensure_placeholder_members WHERE dimension = 'customer') AS country,
       (SELECT zone FROM ensure_placeholder_members WHERE dimension = 'customer') AS zone,
       (SELECT member_name FROM ensure_placeholder_members WHERE dimension = 'salesperson') AS slp_name
FROM read_monthly_sales
JOIN (SELECT * FROM daily_rates QUALIFY date = min(date) OVER (PARTITION BY year, number_month)) USING (year, number_month)
LEFT JOIN load_product_dimension USING (item_code)
WHERE status = 'valid'

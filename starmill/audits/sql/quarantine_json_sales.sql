-- The monthly sales that are invalid or whose month has no rate.
-- uses: read_monthly_sales, daily_rates
SELECT file_id, period_pos, sale_pos, printf('%d-%02d', year, number_month) AS period, item_code, quantity, price,
       if(status = 'valid', 'no_month', status) AS reason
FROM read_monthly_sales sale
WHERE status <> 'valid'
   OR NOT EXISTS (SELECT 1 FROM daily_rates rate WHERE rate.year = sale.year AND rate.number_month = sale.number_month)

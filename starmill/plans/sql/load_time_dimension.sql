-- One time member per valid row of the rate sheet.
-- uses: sheet_quotes
SELECT row_no, row_number() OVER (ORDER BY date, row_no) AS id_time, date, day(date)::INT AS day,
       monthname(date) AS month, year(date)::INT AS year, tipo_cambio,
       month(date)::INT AS number_month, quarter(date)::INT AS quarter
FROM sheet_quotes
WHERE date IS NOT NULL AND tipo_cambio IS NOT NULL

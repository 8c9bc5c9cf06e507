-- The rate sheet's invalid rows.
-- uses: sheet_quotes
SELECT row_no, fecha, tipocambio_usd_crc, if(date IS NULL, 'bad_date', 'bad_rate') AS reason
FROM sheet_quotes
WHERE date IS NULL OR tipo_cambio IS NULL

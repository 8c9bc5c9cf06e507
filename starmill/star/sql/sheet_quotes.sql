-- The rate sheet's rows with their date and rate, each null where the cell is invalid.
WITH cells AS (
    SELECT *, trim(fecha, ' ') AS day_text, replace(trim(tipocambio_usd_crc, ' '), ',', '.') AS rate_text FROM rate_sheet
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day_text, '%Y-%m-%d')
                WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                    THEN try_strptime(day_text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day_text, '%m/%d/%Y')
           END::DATE AS day,
           CASE WHEN regexp_full_match(rate_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(rate_text AS DOUBLE) END AS rate
    FROM cells
)
SELECT row_no, fecha, tipocambio_usd_crc,
       CASE WHEN year(day) > 0 THEN day END AS date, CASE WHEN isfinite(rate) THEN rate END AS tipo_cambio
FROM parsed

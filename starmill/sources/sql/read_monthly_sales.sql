-- One typed, checked row per sale of the well-formed monthly files.
-- uses: monthly_periods
WITH sales AS (
    SELECT file_id, period_pos, anio, mes, generate_subscripts(ventas, 1) - 1 AS sale_pos, unnest(ventas) AS sale
    FROM (
        SELECT file_id, period_pos, period ->> 'anio' AS anio, period ->> 'mes' AS mes,
               json_extract(period, '$.ventas[*]') AS ventas
        FROM monthly_periods
    )
),
texts AS (
    SELECT *, sale ->> 'item' AS item_code, sale ->> 'cantidad' AS cantidad, sale ->> 'precio' AS precio FROM sales
),
parsed AS (
    SELECT *, list_transform([anio, mes, cantidad, precio], lambda cell:
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS numbers
    FROM texts
),
typed AS (
    SELECT *,
           CASE WHEN numbers[1] BETWEEN 1000 AND 9999 AND numbers[1] % 1 = 0 THEN numbers[1] END::INT AS year,
           CASE WHEN numbers[2] BETWEEN 1 AND 12 AND numbers[2] % 1 = 0 THEN numbers[2] END::INT AS number_month,
           numbers[3] AS quantity, numbers[4] AS price
    FROM parsed
)
SELECT file_id, period_pos::INT AS period_pos, sale_pos::INT AS sale_pos, year, number_month, item_code, quantity, price,
       CASE WHEN year IS NULL OR number_month IS NULL THEN 'bad_period'
            WHEN item_code IS NULL OR cantidad IS NULL OR precio IS NULL THEN 'missing_value'
            WHEN quantity IS NULL OR price IS NULL THEN 'bad_number'
            ELSE 'valid' END AS status
FROM typed

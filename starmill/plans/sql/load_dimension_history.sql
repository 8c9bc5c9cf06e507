-- The versions of customers and products when the later extracts hold from July 2025, with their facts.
-- uses: load_customer_dimension, load_product_dimension, document_sales
WITH earlier AS (
    SELECT 'customer' AS dimension, card_code AS member_code, [card_name, country, zone, NULL] AS was
    FROM load_customer_dimension
    UNION ALL SELECT 'product', item_code, [item_name, NULL, NULL, brand] FROM load_product_dimension
),
later AS (
    SELECT 'customer' AS dimension, card_code AS member_code,
           [card_name, coalesce(country, 'NA'), coalesce(code_name, 'Sin Zona'), NULL] AS now
    FROM partners_later LEFT JOIN code_lists ON list_name = 'ZONAS' AND list_code = u_zona WHERE card_type = 'C'
    UNION ALL
    SELECT 'product', item_code, [item_name, NULL, NULL, coalesce(code_name, 'Sin Marca')]
    FROM articles_later LEFT JOIN code_lists ON list_name = 'MARCAS' AND list_code = u_marca
),
compared AS (SELECT *, was IS DISTINCT FROM now AS differs FROM earlier FULL JOIN later USING (dimension, member_code)),
versions AS (
    SELECT dimension, member_code, 1 AS version, NULL::DATE AS valid_from, if(differs, DATE '2025-07-01', NULL) AS valid_to,
           was AS tracked, NOT differs OR now IS NULL AS is_last
    FROM compared WHERE was IS NOT NULL
    UNION ALL
    SELECT dimension, member_code, if(was IS NULL, 1, 2), DATE '2025-07-01', NULL, now, true
    FROM compared WHERE differs AND now IS NOT NULL
),
totals AS (
    SELECT dimension, member_code, version, count(*) AS facts, sum(doct_total_fc::DECIMAL(30, 9)) AS usd
    FROM (
        SELECT unnest(['customer', 'product']) AS dimension, unnest([card_code, item_code]) AS member_code, date, doct_total_fc
        FROM document_sales
    ) JOIN versions USING (dimension, member_code)
    WHERE if(date < DATE '2025-07-01', version = 1, is_last)
    GROUP BY ALL
)
SELECT dimension, member_code, version,
       row_number() OVER (PARTITION BY dimension ORDER BY valid_from NULLS FIRST, member_code) AS version_id,
       valid_from, valid_to, tracked[1] AS member_name, tracked[2] AS country, tracked[3] AS zone, tracked[4] AS brand,
       coalesce(facts, 0) AS facts, round(coalesce(usd, 0), 4)::DOUBLE AS usd
FROM versions LEFT JOIN totals USING (dimension, member_code, version)

-- The ten best-selling products of each quarter and zone.
-- uses: document_sales
WITH totals AS (
    SELECT year, quarter, zone, item_code,
           round(coalesce(sum(quantity), 0), 4) AS quantity, round(coalesce(sum(doct_total_fc), 0), 4) AS usd
    FROM document_sales GROUP BY ALL
)
SELECT year, quarter, zone, row_number() OVER (PARTITION BY year, quarter, zone ORDER BY usd DESC, item_code)::INT AS place,
       item_code, item_name, quantity, usd
FROM totals JOIN articles USING (item_code)
QUALIFY place <= 10

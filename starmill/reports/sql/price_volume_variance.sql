-- Each brand's change in gross sales from 2024 to 2025, by cause.
-- uses: document_sales
WITH items AS (
    SELECT year, brand, item_code, sum(quantity) AS units, sum(doct_total_fc) AS usd, usd / units AS unit_price
    FROM document_sales WHERE quantity > 0 AND price IS NOT NULL GROUP BY year, brand, item_code
)
SELECT brand, coalesce(sum(base.usd), 0) AS base_usd, coalesce(sum(later.usd), 0) AS current_usd,
       coalesce(sum((later.unit_price - base.unit_price) * later.units), 0) AS price_effect,
       coalesce(sum((later.units - base.units) * base.unit_price), 0) AS volume_effect,
       coalesce(sum(later.usd) FILTER (base.usd IS NULL), 0) AS new_usd,
       coalesce(sum(base.usd) FILTER (later.usd IS NULL), 0) AS lost_usd
FROM (FROM items WHERE year = 2024) base FULL JOIN (FROM items WHERE year = 2025) later USING (brand, item_code)
GROUP BY brand

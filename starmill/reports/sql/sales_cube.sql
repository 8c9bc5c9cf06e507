-- All sales for every subset of year, country and brand.
-- uses: load_warehouse
SELECT year, country, brand, count(*) AS facts, count(DISTINCT card_code) AS customers,
       coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc
FROM (SELECT year(date)::INT AS year, * FROM load_warehouse)
GROUP BY CUBE (year, country, brand)
HAVING facts > 0

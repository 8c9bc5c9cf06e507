-- All sales per month, quarter, year and overall.
-- uses: document_sales, summary_sales
SELECT CASE WHEN year IS NULL THEN 'all' WHEN quarter IS NULL THEN 'year' WHEN number_month IS NULL THEN 'quarter'
            ELSE 'month' END AS level,
       year, quarter, number_month, count(*) AS facts, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc,
       coalesce(sum(doct_total_fc) FILTER (file_id IS NOT NULL), 0) AS json_usd
FROM (FROM document_sales UNION ALL BY NAME FROM summary_sales)
GROUP BY ROLLUP (year, quarter, number_month)
HAVING facts > 0

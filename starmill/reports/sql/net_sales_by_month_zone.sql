-- Net sales per month and customer zone.
-- uses: document_sales
SELECT year, number_month, zone, count(*) AS facts, coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc
FROM document_sales
GROUP BY ALL

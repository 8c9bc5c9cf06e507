-- Each month's facts by whether their document was entered before July 2025.
-- uses: document_sales, all_headers
SELECT year, number_month,
       count(*) FILTER (entered_at < '2025-07-01') AS first_facts, count(*) FILTER (entered_at >= '2025-07-01') AS added_facts,
       first_facts > 0 AND added_facts > 0 AS reopened,
       coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(sales.doc_total), 0) AS crc
FROM document_sales sales JOIN all_headers USING (kind, doc_entry)
GROUP BY year, number_month

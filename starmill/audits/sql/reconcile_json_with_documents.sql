-- Documents against monthly files, per month and item.
-- uses: sign_document_lines, read_monthly_sales
WITH documents AS (
    SELECT year(doc_date)::INT AS year, month(doc_date)::INT AS number_month, item_code,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(usd), 0) AS usd
    FROM sign_document_lines WHERE doc_date IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL
),
files AS (
    SELECT year, number_month, item_code, sum(quantity) AS units, sum(quantity * price) AS usd
    FROM read_monthly_sales WHERE status = 'valid' GROUP BY ALL
)
SELECT year, number_month, item_code,
       CASE WHEN files.usd IS NULL THEN 'documents' WHEN documents.usd IS NULL THEN 'json' ELSE 'both' END AS found_in,
       round(coalesce(documents.units, 0), 4) AS doc_quantity, round(coalesce(files.units, 0), 4) AS json_quantity,
       round(coalesce(documents.usd, 0), 4) AS doc_usd, round(coalesce(files.usd, 0), 4) AS json_usd,
       round(json_usd - doc_usd, 4) AS usd_gap
FROM documents FULL JOIN files USING (year, number_month, item_code)

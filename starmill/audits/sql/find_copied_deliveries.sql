-- Each monthly file whose text an earlier one had, with its loadable sales and their dollars.
-- uses: summary_sales
SELECT file_id, file_name, original_id, count(sale_pos) AS sales, coalesce(sum(doct_total_fc), 0) AS usd
FROM (
    SELECT file_id, file_name, min(file_id) OVER (PARTITION BY json_text) AS original_id
    FROM monthly_files WHERE json_text IS NOT NULL
)
LEFT JOIN summary_sales USING (file_id)
WHERE file_id > original_id
GROUP BY ALL

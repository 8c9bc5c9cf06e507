-- Each file name with the facts of its latest well-formed delivery.
-- uses: monthly_periods, summary_sales
SELECT file_name, file_id, deliveries, count(sale_pos) AS facts,
       coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc
FROM (SELECT file_name, max(file_id) AS file_id, count(DISTINCT file_id) AS deliveries FROM monthly_periods GROUP BY file_name)
LEFT JOIN summary_sales USING (file_id)
GROUP BY file_name, file_id, deliveries

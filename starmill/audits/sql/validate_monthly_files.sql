-- Each monthly file's status and counts.
-- uses: monthly_periods, read_monthly_sales
SELECT file_id, CASE WHEN periods IS NULL THEN 'bad_file' WHEN sales IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(periods, 0) AS period_count, coalesce(sales, 0) AS sale_count, coalesce(valid_sales, 0) AS valid_count
FROM monthly_files
LEFT JOIN (SELECT file_id, count(period_pos) AS periods FROM monthly_periods GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS sales, count(*) FILTER (status = 'valid') AS valid_sales FROM read_monthly_sales GROUP BY file_id
) USING (file_id)

-- The documents whose dollar total is missing or disagrees with their lines.
-- uses: all_headers, all_lines
SELECT kind, doc_entry, doc_total_fc, coalesce(sum(line_total), 0) AS lines_total,
       coalesce(sum(quantity * price), 0) AS recomputed, round(doc_total_fc - lines_total, 4) AS difference
FROM all_headers JOIN all_lines USING (kind, doc_entry)
GROUP BY kind, doc_entry, doc_total_fc
HAVING difference IS NULL OR abs(difference) > 0.01

-- Headers without lines and lines without a header.
-- uses: all_headers, all_lines
SELECT kind, doc_entry, 'no_lines' AS problem, 0 AS line_count, doc_total_fc AS usd
FROM all_headers ANTI JOIN all_lines USING (kind, doc_entry)
UNION ALL
SELECT kind, doc_entry, 'no_header', count(*), sum(line_total)
FROM all_lines ANTI JOIN all_headers USING (kind, doc_entry)
GROUP BY kind, doc_entry

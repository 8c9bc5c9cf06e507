-- The runs of missing numbers within each kind of document.
-- uses: all_headers
SELECT kind, lag(doc_entry) OVER (PARTITION BY kind ORDER BY doc_entry) AS after_entry, doc_entry AS before_entry,
       before_entry - after_entry - 1 AS missing
FROM all_headers
QUALIFY missing > 0

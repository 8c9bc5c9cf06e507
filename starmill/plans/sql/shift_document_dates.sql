-- All headers with posting and due dates four years later.
-- uses: all_headers
SELECT * REPLACE ((doc_date + INTERVAL 4 YEAR)::DATE AS doc_date, (doc_due_date + INTERVAL 4 YEAR)::DATE AS doc_due_date)
FROM all_headers

-- Each source's rows by what a load makes of them.
-- uses: load_time_dimension, quarantine_rate_rows, document_sales, quarantine_document_lines
-- uses: summary_sales, quarantine_json_sales, all_headers, all_lines
WITH outcomes (source, outcome) AS (
    SELECT 'rate_sheet', 'loaded' FROM load_time_dimension
    UNION ALL SELECT 'rate_sheet', 'rejected' FROM quarantine_rate_rows
    UNION ALL SELECT 'partners', if(card_type = 'C', 'loaded', 'filtered') FROM partners
    UNION ALL SELECT 'articles', 'loaded' FROM articles
    UNION ALL SELECT 'salespeople', if(active = 'Y', 'loaded', 'filtered') FROM salespeople
    UNION ALL SELECT kind || '_lines', 'loaded' FROM document_sales
    UNION ALL SELECT kind || '_lines', 'rejected' FROM quarantine_document_lines
    UNION ALL SELECT kind || '_lines', 'filtered' FROM all_lines ANTI JOIN all_headers USING (kind, doc_entry)
    UNION ALL SELECT 'json_sales', 'loaded' FROM summary_sales
    UNION ALL SELECT 'json_sales', 'rejected' FROM quarantine_json_sales
    UNION ALL
    SELECT unnest(['rate_sheet', 'partners', 'articles', 'salespeople', 'invoice_lines', 'credit_lines', 'json_sales']), NULL
)
SELECT source, count(outcome) AS rows_read, count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       count(*) FILTER (outcome = 'rejected') AS rows_rejected, count(*) FILTER (outcome = 'filtered') AS rows_filtered
FROM outcomes
GROUP BY source

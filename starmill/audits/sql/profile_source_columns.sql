-- A profile of every column of the operational tables.
WITH records (table_name, record) AS (
    SELECT 'partners', to_json(partners) FROM partners
    UNION ALL SELECT 'articles', to_json(t) FROM (SELECT * REPLACE (on_hand::VARCHAR AS on_hand) FROM articles) t
    UNION ALL SELECT 'article_prices', to_json(t) FROM (SELECT item_code, avg_price::VARCHAR AS avg_price FROM article_prices) t
    UNION ALL SELECT 'salespeople', to_json(salespeople) FROM salespeople
    UNION ALL SELECT 'code_lists', to_json(code_lists) FROM code_lists
    UNION ALL SELECT 'invoices', to_json(invoices) FROM invoices
    UNION ALL SELECT 'invoice_lines', to_json(invoice_lines) FROM invoice_lines
    UNION ALL SELECT 'credit_notes', to_json(credit_notes) FROM credit_notes
    UNION ALL SELECT 'credit_lines', to_json(credit_lines) FROM credit_lines
),
declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('partners', 'articles', 'article_prices', 'salespeople', 'code_lists',
                         'invoices', 'invoice_lines', 'credit_notes', 'credit_lines')
),
cells AS (
    SELECT table_name, column_name, data_type, row_id, record ->> column_name AS printed,
           CASE WHEN data_type <> 'DOUBLE' THEN printed WHEN printed = '-0.0' THEN '0.0' ELSE nullif(printed, 'NaN') END AS cell
    FROM declared LEFT JOIN (SELECT *, row_number() OVER () AS row_id FROM records) USING (table_name)
)
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) FILTER (incomplete) AS incomplete_rows,
       count(row_id) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN data_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM (SELECT *, bool_or(cell IS NULL) OVER (PARTITION BY row_id) AS incomplete FROM cells)
GROUP BY table_name, column_name, data_type

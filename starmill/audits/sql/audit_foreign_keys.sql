-- Per dimension, the signed lines whose key is null or unknown.
-- uses: sign_document_lines, daily_rates
WITH lookups (dimension, code, known) AS (
    SELECT 'customer', card_code, card_code IN (SELECT card_code FROM partners WHERE card_type = 'C') FROM sign_document_lines
    UNION ALL
    SELECT 'product', item_code, item_code IN (SELECT item_code FROM articles) FROM sign_document_lines
    UNION ALL
    SELECT 'salesperson', slp_code::VARCHAR, slp_code IN (SELECT slp_code FROM salespeople WHERE active = 'Y')
    FROM sign_document_lines
    UNION ALL
    SELECT 'time', doc_date::VARCHAR, doc_date IN (SELECT date FROM daily_rates) FROM sign_document_lines
)
SELECT dimension, (SELECT count(*) FROM sign_document_lines) AS facts, count(lookups.dimension) - count(code) AS null_keys,
       count(code) FILTER (NOT known) AS orphan_facts, count(DISTINCT code) FILTER (NOT known) AS orphan_keys
FROM (SELECT unnest(['customer', 'product', 'salesperson', 'time']) AS dimension) LEFT JOIN lookups USING (dimension)
GROUP BY dimension

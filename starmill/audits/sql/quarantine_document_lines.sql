-- The signed lines that miss a dimension, with the first one they miss.
-- uses: sign_document_lines, daily_rates
WITH judged AS (
    SELECT * EXCLUDE (line_total),
           CASE WHEN (card_code IN (SELECT card_code FROM partners WHERE card_type = 'C')) IS NOT TRUE THEN 'no_customer'
                WHEN (item_code IN (SELECT item_code FROM articles)) IS NOT TRUE THEN 'no_product'
                WHEN (slp_code IN (SELECT slp_code FROM salespeople WHERE active = 'Y')) IS NOT TRUE THEN 'no_salesperson'
                WHEN (doc_date IN (SELECT date FROM daily_rates)) IS NOT TRUE THEN 'no_date' END AS reason
    FROM sign_document_lines
)
SELECT * FROM judged WHERE reason IS NOT NULL

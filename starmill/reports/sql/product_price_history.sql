-- The periods in which an item's commonest monthly price stays the same.
-- uses: sign_document_lines
WITH usual AS (
    SELECT item_code, date_trunc('month', doc_date)::DATE AS first_day, price
    FROM sign_document_lines
    WHERE kind = 'invoice' AND item_code IS NOT NULL AND price > 0 AND doc_date IS NOT NULL
    GROUP BY item_code, first_day, price
    QUALIFY row_number() OVER (PARTITION BY item_code, first_day ORDER BY count(*) DESC, price DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY first_day)
              - row_number() OVER (PARTITION BY item_code, price ORDER BY first_day) AS run
    FROM usual
)
SELECT item_code, min(first_day) AS valid_from,
       lead(min(first_day)) OVER (PARTITION BY item_code ORDER BY min(first_day)) AS valid_to, price, count(*)::INT AS months_seen
FROM runs
GROUP BY item_code, price, run

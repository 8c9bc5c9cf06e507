-- The pairs of items that share at least three invoices.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_code) AS baskets
    FROM (SELECT DISTINCT doc_entry, item_code FROM invoice_lines WHERE item_code IS NOT NULL)
)
SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       together / baskets_a AS confidence,
       together * (SELECT count(DISTINCT doc_entry) FROM contents) / (baskets_a * baskets_b) AS lift
FROM contents a JOIN contents b ON a.doc_entry = b.doc_entry AND a.item_code < b.item_code
GROUP BY item_a, item_b, baskets_a, baskets_b
HAVING together >= 3

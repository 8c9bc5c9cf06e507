-- The priced invoice lines with their item's median; outliers have a direction.
-- uses: all_lines
SELECT doc_entry, item_code, quantity, price, median(price) OVER item AS median_price, count(*) OVER item AS item_lines,
       CASE WHEN item_lines < 5 THEN NULL
            WHEN price > 4 * median_price THEN 'high'
            WHEN price < median_price / 4 THEN 'low' END AS direction
FROM all_lines
WHERE kind = 'invoice' AND item_code IS NOT NULL AND price > 0
WINDOW item AS (PARTITION BY item_code)

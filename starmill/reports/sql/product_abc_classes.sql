-- Products by their cumulative share of net sales.
-- uses: document_sales
WITH items AS (
    SELECT item_code, round(sum(doct_total_fc), 4) AS usd, usd::DECIMAL(27, 4) AS exact
    FROM document_sales GROUP BY item_code HAVING usd > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(exact) OVER best AS so_far, sum(exact) OVER () AS overall
    FROM items WINDOW best AS (ORDER BY usd DESC, item_code)
)
SELECT item_code, usd, place, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - exact < overall * 0.8 THEN 'A' WHEN so_far - exact < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

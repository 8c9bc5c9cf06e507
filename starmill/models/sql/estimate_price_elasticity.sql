-- Per brand, the slope of log quantity on log price, both centred per item.
-- uses: judged_prices, load_product_dimension
WITH centred AS (
    SELECT item_code, ln(price) - avg(ln(price)) OVER item AS x, ln(quantity) - avg(ln(quantity)) OVER item AS y,
           min(price) OVER item < max(price) OVER item AS varies
    FROM judged_prices WHERE direction IS NULL AND quantity > 0
    WINDOW item AS (PARTITION BY item_code)
)
SELECT brand, count(*) AS line_count, count(DISTINCT item_code) AS item_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN load_product_dimension USING (item_code)
GROUP BY brand

-- All articles with brand, whole-unit stock and mean price. The mean is taken in whole millionths to stay exact.
WITH prices AS (
    SELECT item_code, sum((avg_price * 1000000)::HUGEINT) AS millionths, count(avg_price) AS depots
    FROM article_prices GROUP BY item_code
)
SELECT item_code, row_number() OVER (ORDER BY item_code) AS id_product, item_name,
       coalesce(code_name, 'Sin Marca') AS brand, trunc(on_hand)::INT AS on_hand,
       coalesce((sign(millionths) * ((abs(millionths) + 5000 * depots) // (10000 * depots)))::BIGINT * 0.01, 0)
           ::DECIMAL(10, 2) AS avg_price,
       coalesce(card_code, 'NA') AS card_code, NULL::VARCHAR AS whs_code, NULL::VARCHAR AS whs_name
FROM articles
LEFT JOIN prices USING (item_code)
LEFT JOIN code_lists ON list_name = 'MARCAS' AND list_code = u_marca

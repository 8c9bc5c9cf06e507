-- What each known item sold and what came back.
-- uses: sign_document_lines
SELECT item_code,
       round(coalesce(sum(quantity) FILTER (kind = 'invoice'), 0), 4) AS sold_quantity,
       round(coalesce(sum(-quantity) FILTER (kind = 'credit'), 0), 4) AS credited_quantity,
       round(coalesce(sum(usd) FILTER (kind = 'invoice'), 0), 4) AS sold_usd,
       round(coalesce(sum(-usd) FILTER (kind = 'credit'), 0), 4) AS credited_usd,
       CASE WHEN sold_quantity > 0 THEN credited_quantity / sold_quantity END AS return_rate
FROM sign_document_lines SEMI JOIN articles USING (item_code)
GROUP BY item_code

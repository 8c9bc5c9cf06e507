-- Yearly gross margin per supplier.
-- uses: document_sales, load_product_dimension
SELECT year, product.card_code AS supplier_code, card_name AS supplier_name, round(sum(doct_total_fc), 4) AS usd,
       round(sum(quantity * avg_price), 4) AS cost, round(usd - cost, 4) AS margin,
       CASE WHEN usd > 0 THEN margin / usd END AS margin_share, count(*) FILTER (avg_price = 0) AS uncosted_facts
FROM document_sales
JOIN load_product_dimension product USING (item_code)
LEFT JOIN partners ON partners.card_code = product.card_code
WHERE quantity IS NOT NULL AND price IS NOT NULL
GROUP BY year, supplier_code, supplier_name

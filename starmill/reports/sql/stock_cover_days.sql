-- Each product's stock against its sales of the latest 90 days.
-- uses: document_sales, load_product_dimension
SELECT item_code, on_hand, (on_hand * avg_price::DECIMAL(20, 2))::DOUBLE AS stock_usd,
       round(coalesce(sum(quantity) FILTER (date > latest - 90), 0), 4) AS recent_quantity,
       CASE WHEN on_hand >= 0 AND recent_quantity > 0 THEN 90.0 * on_hand / recent_quantity END AS cover_days,
       max(date) FILTER (quantity > 0) AS last_sold
FROM load_product_dimension LEFT JOIN (SELECT *, max(date) OVER () AS latest FROM document_sales) USING (item_code)
GROUP BY item_code, on_hand, avg_price

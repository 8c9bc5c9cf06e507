-- Products inferred from all monthly sales, after the item master was merged into them.
-- uses: sold_products, load_product_dimension
WITH merged AS (
    SELECT * EXCLUDE (id_product), if(item_code IN (SELECT item_code FROM sold_products), 'completed', 'inserted') AS action
    FROM load_product_dimension
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM sold_products ANTI JOIN articles USING (item_code)
)
SELECT item_code, row_number() OVER (ORDER BY action = 'inserted', item_code) AS id_product, * EXCLUDE (item_code)
FROM merged

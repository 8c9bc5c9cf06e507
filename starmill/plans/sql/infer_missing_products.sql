-- The products created for sold items that the item master lacks.
-- uses: sold_products
SELECT item_code, (SELECT count(*) FROM articles) + row_number() OVER (ORDER BY item_code) AS id_product,
       * EXCLUDE (item_code)
FROM sold_products ANTI JOIN articles USING (item_code)

-- Product ids after the item master and then the monthly sales were loaded.
-- uses: load_product_dimension, infer_missing_products
SELECT item_code, id_product, 1 AS load_no FROM load_product_dimension
UNION ALL
SELECT item_code, id_product, 2 FROM infer_missing_products

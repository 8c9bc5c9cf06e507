-- The size of each table after a full load, and after an operational load on top of it.
-- uses: resume_warehouse_load, load_salesperson_dimension, document_sales
SELECT table_name, row_count AS rows_before,
       CASE table_name WHEN 'DIM_Product' THEN (SELECT count(*) FROM articles)
                       WHEN 'DIM_SalesPerson' THEN (SELECT count(*) FROM load_salesperson_dimension)
                       WHEN 'FACT_Sales' THEN (SELECT count(*) FROM document_sales)
                       ELSE row_count END AS rows_after
FROM resume_warehouse_load

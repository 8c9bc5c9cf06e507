-- The size of each table after a full load, and the totals of the fact.
-- uses: load_warehouse, load_time_dimension, ensure_placeholder_members, assign_surrogate_keys
SELECT 'FACT_Sales' AS table_name, count(*) AS row_count,
       coalesce(sum(doct_total_fc), 0) AS usd, coalesce(sum(doc_total), 0) AS crc
FROM load_warehouse
UNION ALL SELECT 'DIM_Time', count(*), NULL, NULL FROM load_time_dimension
UNION ALL SELECT 'DIM_Product', count(*), NULL, NULL FROM assign_surrogate_keys
UNION ALL
SELECT if(dimension = 'customer', 'DIM_Customer', 'DIM_SalesPerson'), member_count, NULL, NULL FROM ensure_placeholder_members

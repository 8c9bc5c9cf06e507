-- A stand-in product for each item of a valid monthly sale, priced at its first sale.
-- uses: read_monthly_sales
SELECT item_code, 'Producto ' || item_code AS item_name, 'Desconocido' AS brand, 0 AS on_hand,
       try_cast(first(price ORDER BY file_id, period_pos, sale_pos)::VARCHAR AS DECIMAL(10, 2)) AS avg_price,
       'DUMMY' AS card_code, 'WH01' AS whs_code, 'Warehouse JSON' AS whs_name
FROM read_monthly_sales
WHERE status = 'valid'
GROUP BY item_code

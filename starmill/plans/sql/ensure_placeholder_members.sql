-- The customer and the salesperson that monthly sales are booked to: the stored ones, or else new ones.
-- uses: load_customer_dimension, load_salesperson_dimension
WITH members AS (
    SELECT 'customer' AS dimension, id_customer AS member_id, card_code AS member_code, card_name AS member_name,
           card_type, country, zone, false AS created
    FROM load_customer_dimension
    UNION ALL
    SELECT 'customer', count(*) + 1, 'DUMMY_JSON', 'Cliente JSON', 'C', 'XXX', 'Desconocido', true
    FROM load_customer_dimension HAVING count(*) FILTER (card_code = 'DUMMY_JSON') = 0
    UNION ALL
    SELECT 'salesperson', id_sales_person, slp_code::VARCHAR, slp_name, NULL, NULL, NULL, false
    FROM load_salesperson_dimension
    UNION ALL
    SELECT 'salesperson', count(*) + 1, '-1', 'Vendedor JSON', NULL, NULL, NULL, true
    FROM load_salesperson_dimension HAVING count(*) FILTER (slp_code = -1) = 0
)
SELECT *, count(*) OVER (PARTITION BY dimension) AS member_count
FROM members
QUALIFY member_code = if(dimension = 'customer', 'DUMMY_JSON', '-1')

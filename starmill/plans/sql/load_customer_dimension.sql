-- The partners that are customers, with their zone's name.
SELECT card_code, row_number() OVER (ORDER BY card_code) AS id_customer, card_name, card_type,
       coalesce(country, 'NA') AS country, coalesce(code_name, 'Sin Zona') AS zone
FROM partners LEFT JOIN code_lists ON list_name = 'ZONAS' AND list_code = u_zona
WHERE card_type = 'C'

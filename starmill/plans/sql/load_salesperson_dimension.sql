-- The active salespeople.
SELECT slp_code, row_number() OVER (ORDER BY slp_code) AS id_sales_person, slp_name, active, u_gestor AS gestor
FROM salespeople
WHERE active = 'Y'

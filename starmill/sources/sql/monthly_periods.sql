-- The periods of the well-formed monthly files. A file without periods keeps one empty row.
WITH arrays AS (
    SELECT file_id, file_name, json_extract(json_text, '$[*]') AS periods
    FROM (SELECT file_id, file_name, CASE WHEN json_valid(json_text) THEN json_text END AS json_text FROM monthly_files)
    WHERE json_type(json_text) = 'ARRAY'
),
well_formed AS (
    SELECT * FROM arrays
    WHERE len(list_filter(periods, lambda period:
        json_type(period) IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_type(period, '$.ventas'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR len(list_filter(json_type(period, '$.ventas[*]'), lambda kind: kind <> 'OBJECT')) > 0)) = 0
)
SELECT file_id, file_name, generate_subscripts(periods, 1) - 1 AS period_pos, unnest(periods) AS period FROM well_formed
UNION ALL
SELECT file_id, file_name, NULL, NULL FROM well_formed WHERE len(periods) = 0

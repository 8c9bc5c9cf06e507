-- Unknown codes with the master codes that differ only in case, spaces or hyphens.
-- uses: all_headers, all_lines
WITH codes (code_kind, code, in_master) AS (
    SELECT 'item', item_code, false FROM all_lines
    UNION ALL SELECT 'item', item_code, true FROM articles
    UNION ALL SELECT 'partner', card_code, false FROM all_headers
    UNION ALL SELECT 'partner', card_code, true FROM partners
),
counted AS (
    SELECT code_kind, code, translate(code, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
           count(*) AS uses, bool_or(in_master) AS in_master
    FROM codes WHERE code IS NOT NULL GROUP BY code_kind, code
)
SELECT raw.code_kind, raw.code AS raw_code, raw.uses, min(master.code) AS suggested_code, count(master.code) AS candidates
FROM counted raw
LEFT JOIN counted master ON master.in_master AND master.code_kind = raw.code_kind AND master.plain = raw.plain
WHERE NOT raw.in_master
GROUP BY ALL

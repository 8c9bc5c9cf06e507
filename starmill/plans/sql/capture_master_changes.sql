-- Every value in which the later extracts of the masters differ from the earlier ones.
WITH all_partners AS (SELECT false AS later, * FROM partners UNION ALL BY NAME SELECT true AS later, * FROM partners_later),
all_articles AS (SELECT false AS later, * FROM articles UNION ALL BY NAME SELECT true AS later, * FROM articles_later),
cells AS (
    SELECT later, 'partner' AS master, card_code AS member_code,
           unnest(['card_name', 'card_type', 'country', 'u_zona']) AS column_name,
           unnest([card_name, card_type, country, u_zona]) AS cell
    FROM all_partners
    UNION ALL
    SELECT later, 'item', item_code, unnest(['item_name', 'u_marca', 'on_hand', 'card_code']),
           unnest([item_name, u_marca, on_hand::VARCHAR, card_code])
    FROM all_articles
)
SELECT master, member_code, column_name,
       CASE WHEN was.later IS NULL THEN 'added' WHEN now.later IS NULL THEN 'removed' ELSE 'changed' END AS change,
       was.cell AS old_value, now.cell AS new_value
FROM (FROM cells WHERE NOT later) was FULL JOIN (FROM cells WHERE later) now USING (master, member_code, column_name)
WHERE was.later IS NULL OR now.later IS NULL OR was.cell IS DISTINCT FROM now.cell

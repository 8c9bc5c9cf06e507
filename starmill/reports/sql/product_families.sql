-- The items connected by frequent joint purchases.
-- uses: items_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([item_a, item_b]) AS member, unnest([item_b, item_a]) AS neighbour
    FROM items_bought_together WHERE 10 * together >= greatest(baskets_a, baskets_b)
),
reached (item_code, member) AS (
    SELECT item_code, item_code FROM invoice_lines WHERE item_code IS NOT NULL
    UNION
    SELECT item_code, neighbour FROM reached JOIN links USING (member)
)
SELECT item_code, min(member) AS family, count(*) AS family_size FROM reached GROUP BY item_code

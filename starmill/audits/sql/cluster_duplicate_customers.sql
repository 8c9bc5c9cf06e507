-- Customers connected by names that are at most one edit apart.
WITH RECURSIVE names AS (
    SELECT card_code, regexp_replace(lower(strip_accents(card_name)), '[^a-z0-9]', '', 'g') AS name
    FROM partners WHERE card_type = 'C'
),
links AS MATERIALIZED (
    SELECT one.card_code AS member, other.card_code AS neighbour
    FROM names one JOIN names other ON abs(length(one.name) - length(other.name)) <= 1
    WHERE length(one.name) >= 8 AND length(other.name) >= 8 AND levenshtein(one.name, other.name) <= 1
),
reached (card_code, member) AS (
    SELECT card_code, card_code FROM names
    UNION
    SELECT card_code, neighbour FROM reached JOIN links USING (member)
)
SELECT card_code, min(member) AS master_code, count(*) AS cluster_size FROM reached GROUP BY card_code

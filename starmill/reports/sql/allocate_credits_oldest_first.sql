-- Credit notes served one after another from the units of the invoices dated up to them.
-- uses: all_headers, all_lines
WITH RECURSIVE documents AS (
    SELECT kind, card_code, item_code, doc_date, doc_entry, sum(quantity)::DECIMAL(27, 4) AS units
    FROM all_headers JOIN all_lines USING (kind, doc_entry)
    WHERE card_code IS NOT NULL AND doc_date IS NOT NULL AND item_code IS NOT NULL AND quantity > 0
    GROUP BY ALL HAVING units > 0
),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_code, item_code, kind ORDER BY doc_date, doc_entry) AS turn,
           sum(if(kind = 'invoice', units, 0))
               OVER (PARTITION BY card_code, item_code ORDER BY doc_date, kind = 'credit', doc_entry) AS bought
    FROM documents
),
served (card_code, item_code, turn, credit_entry, wanted, taken_before, taken) AS (
    SELECT DISTINCT card_code, item_code, 0::BIGINT, NULL::BIGINT, 0::DECIMAL(38, 4), 0::DECIMAL(38, 4), 0::DECIMAL(38, 4)
    FROM queued WHERE kind = 'credit'
    UNION ALL
    SELECT card_code, item_code, queued.turn, doc_entry, units, taken, least(taken + units, bought)
    FROM served JOIN queued USING (card_code, item_code)
    WHERE kind = 'credit' AND queued.turn = served.turn + 1
)
SELECT credit_entry, item_code, doc_entry AS invoice_entry, card_code,
       (least(taken, bought) - greatest(taken_before, bought - units))::DOUBLE AS units
FROM served JOIN queued USING (card_code, item_code)
WHERE kind = 'invoice' AND least(taken, bought) > greatest(taken_before, bought - queued.units)
UNION ALL
SELECT credit_entry, item_code, NULL, card_code, (wanted - (taken - taken_before))::DOUBLE
FROM served
WHERE wanted > taken - taken_before

-- The rejected lines that would load if each mistyped code with a single candidate were corrected.
-- uses: quarantine_document_lines, suggest_code_repairs, daily_rates
WITH repairs AS (FROM suggest_code_repairs WHERE candidates = 1)
SELECT kind, doc_entry, card_code AS raw_card_code, coalesce(partner.suggested_code, card_code) AS meant_card_code,
       item_code AS raw_item_code, coalesce(item.suggested_code, item_code) AS meant_item_code,
       usd, usd * tipo_cambio AS crc
FROM quarantine_document_lines
LEFT JOIN repairs partner ON partner.code_kind = 'partner' AND partner.raw_code = card_code
LEFT JOIN repairs item ON item.code_kind = 'item' AND item.raw_code = item_code
JOIN daily_rates ON date = doc_date
WHERE meant_card_code IN (SELECT card_code FROM partners WHERE card_type = 'C')
  AND meant_item_code IN (SELECT item_code FROM articles)
  AND slp_code IN (SELECT slp_code FROM salespeople WHERE active = 'Y')

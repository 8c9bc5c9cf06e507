-- The invoice lines priced far from their item's median.
-- uses: judged_prices
SELECT * FROM judged_prices WHERE direction IS NOT NULL

-- Each customer's daily, cumulative and trailing 30-day sales.
-- uses: document_sales
SELECT card_code, date, round(net, 4) AS usd, round(sum(net) OVER days, 4) AS running_usd,
       round(sum(net) OVER (days RANGE INTERVAL 29 DAY PRECEDING), 4) AS trailing_usd
FROM (SELECT card_code, date, coalesce(sum(doct_total_fc), 0) AS net FROM document_sales GROUP BY ALL)
WINDOW days AS (PARTITION BY card_code ORDER BY date)

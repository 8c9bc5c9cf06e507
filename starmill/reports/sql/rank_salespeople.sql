-- Each salesperson's monthly sales within the manager's team.
-- uses: document_sales
WITH months AS (
    SELECT year, number_month, slp_code, gestor, count(DISTINCT card_code) AS customers,
           round(coalesce(sum(doct_total_fc), 0), 4) AS usd
    FROM document_sales GROUP BY ALL
)
SELECT *, rank() OVER (team ORDER BY usd DESC)::INT AS team_rank,
       CASE WHEN round(sum(usd) OVER team, 4) > 0 THEN usd / round(sum(usd) OVER team, 4) END AS team_share
FROM months
WINDOW team AS (PARTITION BY year, number_month, gestor)

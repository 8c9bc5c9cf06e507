-- Each person's own sales and those of everyone whose chain of managers reaches them.
-- uses: document_sales
WITH RECURSIVE people AS (
    SELECT slp_code,
           (SELECT min(slp_code) FROM salespeople manager WHERE manager.slp_name = person.u_gestor) AS manager_code,
           (SELECT coalesce(sum(doct_total_fc), 0) FROM document_sales sale WHERE sale.slp_code = person.slp_code) AS usd
    FROM salespeople person
),
teams (leader, member) AS (
    SELECT slp_code, slp_code FROM people
    UNION
    SELECT leader, slp_code FROM teams JOIN people ON manager_code = member
)
SELECT head.slp_code, head.manager_code, count(*) AS team_size,
       round(head.usd, 4) AS own_usd, round(sum(below.usd), 4) AS team_usd
FROM teams JOIN people head ON head.slp_code = leader JOIN people below ON below.slp_code = member
GROUP BY head.slp_code, head.manager_code, head.usd

-- Each item's monthly units, smoothed month by month.
-- uses: document_sales
WITH RECURSIVE monthly AS (
    SELECT item_code, year * 12 + number_month AS month_no, greatest(coalesce(sum(quantity), 0), 0) AS units
    FROM document_sales GROUP BY ALL
),
steps (item_code, month_no, months, level, error) AS (
    SELECT item_code, min(month_no), 1, arg_min(units, month_no), 0::DOUBLE FROM monthly GROUP BY item_code
    UNION ALL
    SELECT steps.item_code, steps.month_no + 1, months + 1,
           0.3 * coalesce(units, 0) + 0.7 * level, error + abs(coalesce(units, 0) - level)
    FROM steps LEFT JOIN monthly ON monthly.item_code = steps.item_code AND monthly.month_no = steps.month_no + 1
    WHERE steps.month_no < (SELECT max(month_no) FROM monthly)
)
SELECT item_code, months, level AS demand, error / nullif(months - 1, 0) AS mean_error
FROM steps
WHERE month_no = (SELECT max(month_no) FROM monthly)

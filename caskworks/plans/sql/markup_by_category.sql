-- Price-to-cost ratios per category name (DuckDB).
WITH m AS (
    SELECT category_name,
        CASE WHEN state_bottle_cost > 0 AND state_bottle_retail IS NOT NULL THEN state_bottle_retail / state_bottle_cost END AS markup
    FROM invoice_lines
)
SELECT category_name, count(markup) AS priced_lines, avg(markup) AS avg_markup, min(markup) AS min_markup, max(markup) AS max_markup
FROM m
GROUP BY category_name

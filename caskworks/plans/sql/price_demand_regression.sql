-- Least-squares slope of log bottles on log unit price per category group (DuckDB).
SELECT g.category_group, count(*) AS n_lines,
    regr_slope(ln(l.bottles_sold), ln(l.state_bottle_retail)) AS elasticity,
    regr_intercept(ln(l.bottles_sold), ln(l.state_bottle_retail)) AS intercept
FROM invoice_lines l
JOIN category_groups g ON g.category = l.category
WHERE l.bottles_sold > 0 AND l.state_bottle_retail > 0
GROUP BY g.category_group
HAVING count(*) >= 3 AND count(DISTINCT l.state_bottle_retail) >= 2

-- Items on at least one percent of all lines, with exact line counts (DuckDB).
SELECT item_number, count(*) AS approx_lines
FROM invoice_lines
GROUP BY item_number
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)

-- Distinct names per category code (DuckDB).
SELECT category,
    CAST(count(DISTINCT category_name) AS INTEGER) AS name_count,
    coalesce(array_agg(DISTINCT category_name ORDER BY category_name) FILTER (WHERE category_name IS NOT NULL), []) AS names
FROM invoice_lines
WHERE category IS NOT NULL
GROUP BY category

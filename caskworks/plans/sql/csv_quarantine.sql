-- Records of the CSV export files with their field counts (DuckDB).
WITH l AS (
    SELECT file_name, line_no, line_text,
        (length(line_text) - length(replace(line_text, '"', ''))) % 2 AS q
    FROM extract_files
),
s AS (
    SELECT *, coalesce(sum(q) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS inside
    FROM l
),
st AS (
    SELECT *, CASE WHEN inside = 0 AND line_text <> '' THEN line_no END AS start FROM s
),
r AS (
    SELECT *, coalesce(start, CASE WHEN inside = 1 THEN max(start) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) AS first_line
    FROM st
),
c AS (
    SELECT file_name, first_line,
        coalesce(list_sum(list_transform(
            list_filter(string_split(line_text, '"'), lambda x, i: (i - 1 + inside) % 2 = 0),
            lambda x: length(x) - length(replace(x, ',', '')))), 0) AS commas
    FROM r
    WHERE first_line IS NOT NULL
),
rec AS (
    SELECT file_name, first_line, CAST(sum(commas) + 1 AS INTEGER) AS field_count FROM c GROUP BY 1, 2
)
SELECT r.file_name, CAST(r.first_line AS BIGINT) AS first_line, r.field_count,
    r.field_count <> coalesce(h.field_count, -1) AS is_malformed
FROM rec r LEFT JOIN rec h ON h.file_name = r.file_name AND h.first_line = 1
WHERE r.first_line <> 1

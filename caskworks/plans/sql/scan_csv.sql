-- Records of the CSV export files, every field as text (DuckDB).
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
rec AS (
    SELECT file_name, first_line, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM r
    WHERE first_line IS NOT NULL AND first_line <> 1
    GROUP BY file_name, first_line
),
split AS (
    SELECT string_split(array_to_string(list_transform(string_split(text, '"'),
        lambda x, i: CASE WHEN (i - 1) % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), chr(1)) AS f
    FROM rec
),
fields AS (
    SELECT list_transform(f, lambda x: CASE
        WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"')
        WHEN x = '' THEN NULL
        ELSE x END) AS f
    FROM split
),
export AS (
    SELECT
        f[1] AS invoice_and_item_number,
        f[2] AS date,
        f[3] AS store_number,
        f[4] AS store_name,
        f[5] AS address,
        f[6] AS city,
        f[7] AS zip_code,
        f[8] AS store_location,
        f[9] AS county_number,
        f[10] AS county,
        f[11] AS category,
        f[12] AS category_name,
        f[13] AS vendor_number,
        f[14] AS vendor_name,
        f[15] AS item_number,
        f[16] AS item_description,
        f[17] AS pack,
        f[18] AS bottle_volume_ml,
        f[19] AS state_bottle_cost,
        f[20] AS state_bottle_retail,
        f[21] AS bottles_sold,
        f[22] AS sale_dollars,
        f[23] AS volume_sold_liters,
        f[24] AS volume_sold_gallons
    FROM fields
)
SELECT * FROM export

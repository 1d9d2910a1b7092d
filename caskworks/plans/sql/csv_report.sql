-- The 20 highest-margin summary rows of the CSV export records (DuckDB).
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
),
typed AS (
    SELECT store_name, category_name, item_description,
        CASE WHEN regexp_matches(bottle_volume_ml, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(bottle_volume_ml, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(bottle_volume_ml, '^\s*[+-]?(\d*)', 1) AS INTEGER) END AS bottle_volume_ml,
        CASE WHEN regexp_matches(vendor_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(vendor_number, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(vendor_number, '^\s*[+-]?(\d*)', 1) AS INTEGER) END AS vendor_number,
        CASE WHEN regexp_matches(state_bottle_cost, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(state_bottle_cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS state_bottle_cost,
        CASE WHEN regexp_matches(state_bottle_retail, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(state_bottle_retail, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS state_bottle_retail,
        CASE WHEN regexp_matches(sale_dollars, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(sale_dollars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_dollars,
        CASE WHEN regexp_matches(bottles_sold, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(bottles_sold, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(bottles_sold, '^\s*[+-]?(\d*)', 1) AS INTEGER) END AS bottles_sold
    FROM export
),
unsigned AS (
    SELECT store_name, category_name,
        item_description || ' ' || CAST(bottle_volume_ml AS VARCHAR) || 'ml' AS item_description,
        vendor_number, state_bottle_cost, state_bottle_retail,
        abs(sale_dollars) AS sale_dollars,
        TRY_CAST(abs(CAST(bottles_sold AS BIGINT)) AS INTEGER) AS bottles_sold
    FROM typed
),
costed AS (
    SELECT *, CAST(round(CAST(format('{}', state_bottle_cost * bottles_sold) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS cost_dollars FROM unsigned
),
enriched AS (
    SELECT *, CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS revenue_dollars FROM costed
)
SELECT
    store_name, item_description, vendor_number, state_bottle_cost, state_bottle_retail, category_name,
    CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars,
    CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold,
    CAST(round(sum(TRY_CAST(cost_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_cost_dollars,
    CAST(round(sum(TRY_CAST(revenue_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_revenue_dollars
FROM enriched
GROUP BY ALL
ORDER BY total_revenue_dollars DESC NULLS LAST, store_name NULLS LAST, item_description NULLS LAST,
    vendor_number NULLS LAST, state_bottle_cost NULLS LAST, state_bottle_retail NULLS LAST,
    category_name NULLS LAST
LIMIT 20

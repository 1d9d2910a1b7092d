-- Sales per bottle size and its share (DuckDB).
WITH per_size AS (
    SELECT bottle_volume_ml, count(*) AS line_count, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold,
        coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS s
    FROM invoice_lines GROUP BY bottle_volume_ml
),
grand AS (SELECT sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))) AS g FROM invoice_lines)
SELECT bottle_volume_ml, line_count, total_bottles_sold, CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CASE WHEN g <> 0 THEN CAST(s AS DOUBLE) / CAST(g AS DOUBLE) END AS sales_share
FROM per_size, grand

-- Sales of each month at its close, five days after its end, and now (DuckDB).
WITH arrived AS (
    SELECT * EXCLUDE (loaded_at), min(timezone('UTC', loaded_at)) AS arrived FROM invoice_lines GROUP BY ALL
),
timed AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(last_day(sale_date) + 6 AS TIMESTAMP) AS close,
        CASE WHEN isfinite(sale_dollars) THEN CAST(sale_dollars AS DECIMAL(38, 6)) END AS s, arrived
    FROM arrived
),
months AS (
    SELECT month, close, round(coalesce(sum(s) FILTER (arrived < close), 0), 2) AS closed, round(coalesce(sum(s), 0), 2) AS final,
        count(*) FILTER (arrived >= close) AS late_lines
    FROM timed GROUP BY ALL
)
SELECT month, CAST(closed AS DOUBLE) AS closed_sale_dollars, CAST(final AS DOUBLE) AS final_sale_dollars,
    CAST(final - closed AS DOUBLE) AS restatement, late_lines
FROM months WHERE close <= (SELECT max(timezone('UTC', loaded_at)) FROM invoice_lines)

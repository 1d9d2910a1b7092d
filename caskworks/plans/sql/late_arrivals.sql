-- Late lines and longest delay per UTC load date (DuckDB).
WITH d AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, sale_date FROM invoice_lines
)
SELECT load_date, count(*) AS line_count,
    count(*) FILTER (WHERE load_date - sale_date >= 3) AS late_lines,
    CAST(max(load_date - sale_date) AS INTEGER) AS max_delay_days
FROM d
GROUP BY load_date

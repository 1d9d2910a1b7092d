-- Returns per store (DuckDB).
SELECT store_number, count(*) AS line_count,
    count(*) FILTER (WHERE bottles_sold < 0 OR sale_dollars < 0) AS return_lines,
    CAST(coalesce(sum(-bottles_sold) FILTER (WHERE bottles_sold < 0), 0) AS BIGINT) AS returned_bottles,
    CAST(round(coalesce(sum(TRY_CAST(-sale_dollars AS DECIMAL(28, 6))) FILTER (WHERE sale_dollars < 0), 0), 2) AS DOUBLE) AS returned_dollars,
    count(*) FILTER (WHERE bottles_sold < 0 OR sale_dollars < 0) / count(*) AS return_rate
FROM invoice_lines
GROUP BY store_number

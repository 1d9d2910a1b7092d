-- Invoices and basket size per store (DuckDB).
SELECT store_number,
    count(DISTINCT substr(invoice_and_item_number, 1, 14)) AS invoice_count,
    count(*) AS line_count,
    count(*) / count(DISTINCT substr(invoice_and_item_number, 1, 14)) AS avg_lines_per_invoice,
    CAST(coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS DOUBLE)
        / count(DISTINCT substr(invoice_and_item_number, 1, 14)) AS avg_invoice_dollars
FROM invoice_lines
GROUP BY store_number

-- Totals per invoice (DuckDB).
SELECT substr(invoice_and_item_number, 1, 14) AS invoice_number,
    min(store_number) AS store_number, min(sale_date) AS sale_date, count(*) AS line_count,
    CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars,
    CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM invoice_lines
GROUP BY 1

-- Line id with unsigned amount and quantity (DuckDB).
SELECT
    invoice_and_item_number,
    abs(sale_dollars) AS sale_dollars,
    TRY_CAST(abs(CAST(TRY_CAST(bottles_sold AS INTEGER) AS BIGINT)) AS INTEGER) AS bottles_sold
FROM invoice_lines

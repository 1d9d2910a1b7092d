-- Distinct unit cost and price pairs per item (DuckDB).
SELECT item_number, state_bottle_cost, state_bottle_retail,
    min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date, count(*) AS line_count
FROM invoice_lines
GROUP BY ALL

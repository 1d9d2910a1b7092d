-- Items on lines that the catalog does not know (DuckDB).
SELECT item_number, count(*) AS line_count, CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars
FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.item_number = l.item_number)
GROUP BY item_number

-- Lines whose amount differs from unit price times quantity (DuckDB).
WITH priced AS (
    SELECT invoice_and_item_number, timezone('UTC', loaded_at) AS loaded_at, sale_dollars,
        CAST(round(CAST(format('{}', state_bottle_retail * bottles_sold) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS expected_dollars
    FROM invoice_lines
    WHERE state_bottle_retail IS NOT NULL AND bottles_sold IS NOT NULL AND sale_dollars IS NOT NULL
)
SELECT *, sale_dollars - expected_dollars AS difference
FROM priced
WHERE abs(sale_dollars - expected_dollars) > 0.005

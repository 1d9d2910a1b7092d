-- Ten vendors contributing least to sales, with their share (DuckDB).
WITH typed AS (
    SELECT
        invoice_and_item_number,
        store_name,
        category_name,
        item_description,
        TRY_CAST(bottle_volume_ml AS INTEGER) AS bottle_volume_ml,
        CASE WHEN regexp_matches(vendor_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(vendor_number, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(vendor_number, '^\s*[+-]?(\d*)', 1) AS INTEGER)
        END AS vendor_number,
        state_bottle_cost,
        state_bottle_retail,
        sale_dollars,
        TRY_CAST(bottles_sold AS INTEGER) AS bottles_sold
    FROM invoice_lines
),
unsigned AS (
    SELECT
        invoice_and_item_number,
        store_name,
        category_name,
        item_description || ' ' || CAST(bottle_volume_ml AS VARCHAR) || 'ml' AS item_description,
        bottle_volume_ml,
        vendor_number,
        state_bottle_cost,
        state_bottle_retail,
        abs(sale_dollars) AS sale_dollars,
        TRY_CAST(abs(CAST(bottles_sold AS BIGINT)) AS INTEGER) AS bottles_sold
    FROM typed
),
costed AS (
    SELECT *,
        CAST(round(CAST(format('{}', state_bottle_cost * bottles_sold) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS cost_dollars
    FROM unsigned
),
enriched AS (
    SELECT invoice_and_item_number,
    store_name, category_name, item_description, bottle_volume_ml, vendor_number,
        state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold, cost_dollars,
        CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS revenue_dollars
    FROM costed
),
summary AS (
    SELECT
        store_name, item_description, vendor_number, state_bottle_cost, state_bottle_retail, category_name,
        CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars,
        CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold,
        CAST(round(sum(TRY_CAST(cost_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_cost_dollars,
        CAST(round(sum(TRY_CAST(revenue_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_revenue_dollars
    FROM enriched
    GROUP BY ALL
)
, per_vendor AS (
    SELECT vendor_number, sum(TRY_CAST(total_sale_dollars AS DECIMAL(28, 6))) AS s
    FROM summary
    GROUP BY vendor_number
)
SELECT vendor_number,
    CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CASE WHEN (SELECT sum(s) FROM per_vendor) <> 0
         THEN CAST(s AS DOUBLE) / CAST((SELECT sum(s) FROM per_vendor) AS DOUBLE) END AS sales_share
FROM per_vendor
ORDER BY total_sale_dollars ASC NULLS LAST, vendor_number NULLS LAST
LIMIT 10

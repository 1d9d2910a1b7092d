-- Sales, cost, gross margin and margin rate per category group and sale year (DuckDB).
WITH typed AS (
    SELECT
        invoice_and_item_number,
        category,
        sale_date,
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
        category,
        sale_date,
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
    SELECT category, sale_date,
    store_name, category_name, item_description, bottle_volume_ml, vendor_number,
        state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold, cost_dollars,
        CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS revenue_dollars
    FROM costed
)
, per_code AS (
    SELECT category, year(sale_date) AS sale_year,
        sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))) AS s, sum(TRY_CAST(cost_dollars AS DECIMAL(28, 6))) AS c, sum(TRY_CAST(revenue_dollars AS DECIMAL(28, 6))) AS m
    FROM enriched GROUP BY 1, 2
),
per_group AS (
    SELECT g.category_group, p.sale_year, sum(p.s) AS s, sum(p.c) AS c, sum(p.m) AS m
    FROM per_code p LEFT JOIN category_groups g ON g.category = p.category
    GROUP BY 1, 2
)
SELECT category_group, CAST(sale_year AS INTEGER) AS sale_year,
    CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars, CAST(round(c, 2) AS DOUBLE) AS total_cost_dollars, CAST(round(m, 2) AS DOUBLE) AS total_revenue_dollars,
    CASE WHEN s <> 0 THEN CAST(m AS DOUBLE) / CAST(s AS DOUBLE) END AS margin_rate
FROM per_group

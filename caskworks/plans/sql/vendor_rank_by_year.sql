-- Top ten vendors of each year, ties sharing a rank (DuckDB).
WITH s AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CASE WHEN regexp_matches(vendor_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(vendor_number, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(vendor_number, '^\s*[+-]?(\d*)', 1) AS INTEGER) END AS vendor_number,
        CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars
    FROM invoice_lines GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY sale_year ORDER BY total_sale_dollars DESC NULLS LAST) AS INTEGER) AS sales_rank
    FROM s
)
SELECT * FROM r WHERE sales_rank <= 10

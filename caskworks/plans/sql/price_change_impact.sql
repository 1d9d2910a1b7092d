-- Bottles sold in the 28 days before and after each catalog price change (DuckDB).
WITH versions AS (SELECT DISTINCT item_number, valid_from, state_bottle_retail AS retail FROM product_catalog),
changes AS (
    SELECT item_number, valid_from, lag(retail) OVER (PARTITION BY item_number ORDER BY valid_from) AS old_retail, retail AS new_retail
    FROM versions
),
counted AS (
    SELECT c.*,
        CAST(coalesce(sum(l.bottles_sold) FILTER (l.sale_date < c.valid_from), 0) AS BIGINT) AS bottles_before,
        CAST(coalesce(sum(l.bottles_sold) FILTER (l.sale_date >= c.valid_from), 0) AS BIGINT) AS bottles_after
    FROM changes c LEFT JOIN invoice_lines l
        ON l.item_number = c.item_number AND l.sale_date BETWEEN c.valid_from - 28 AND c.valid_from + 27
    WHERE c.old_retail <> c.new_retail
        AND c.valid_from - 28 >= (SELECT min(sale_date) FROM invoice_lines)
        AND c.valid_from + 27 <= (SELECT max(sale_date) FROM invoice_lines)
    GROUP BY ALL
)
SELECT *, (new_retail - old_retail) / nullif(old_retail, 0) AS price_change,
    CASE WHEN bottles_before > 0 THEN (bottles_after - bottles_before) / CAST(bottles_before AS DOUBLE) END AS bottles_change
FROM counted

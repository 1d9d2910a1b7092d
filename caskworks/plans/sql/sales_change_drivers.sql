-- Volume, price and range effects behind each category group's change in sales (DuckDB).
WITH counted AS (
    SELECT item_number, CAST(year(sale_date) AS INTEGER) AS y, sum(bottles_sold) AS q, CAST(sum(CAST(sale_dollars AS DECIMAL(38, 6))) AS DOUBLE) AS s
    FROM invoice_lines WHERE bottles_sold IS NOT NULL AND isfinite(sale_dollars) GROUP BY ALL
),
both_years AS (
    SELECT coalesce(a.item_number, b.item_number) AS item_number, coalesce(a.y, b.y + 1) AS sale_year,
        coalesce(a.q, 0) AS q, coalesce(a.s, 0) AS s, coalesce(b.q, 0) AS q0, coalesce(b.s, 0) AS s0
    FROM counted a FULL JOIN counted b ON a.item_number = b.item_number AND a.y = b.y + 1
),
latest AS (SELECT item_number, max_by(category, valid_from) AS category FROM product_catalog GROUP BY ALL)
SELECT g.category_group, x.sale_year, round(sum(s0), 2) AS prev_sale_dollars, round(sum(s), 2) AS sale_dollars,
    round(coalesce(sum(q * s0 / q0 - s0) FILTER (q > 0 AND q0 > 0), 0), 2) AS volume_effect,
    round(coalesce(sum(s - q * s0 / q0) FILTER (q > 0 AND q0 > 0), 0), 2) AS price_effect,
    round(coalesce(sum(s - s0) FILTER (NOT (q > 0 AND q0 > 0)), 0), 2) AS range_effect
FROM both_years x LEFT JOIN latest USING (item_number) LEFT JOIN category_groups g USING (category)
WHERE x.sale_year IN (SELECT y FROM counted) AND x.sale_year - 1 IN (SELECT y FROM counted)
GROUP BY ALL

-- Yearly sales growth of each chain, in total and for the stores open throughout (DuckDB).
WITH yearly AS (
    SELECT store_number, CAST(year(sale_date) AS INTEGER) AS y,
        coalesce(sum(CASE WHEN isfinite(sale_dollars) THEN CAST(sale_dollars AS DECIMAL(38, 6)) END), 0) AS s
    FROM invoice_lines GROUP BY ALL
),
known AS (
    SELECT y.*, d.opened_on, d.closed_on,
        CASE WHEN contains(d.store_name, '#') THEN lower(trim(regexp_replace(split_part(d.store_name, '#', 1), '\s+', ' ', 'g'))) END AS chain
    FROM yearly y LEFT JOIN store_directory d USING (store_number)
),
groups AS (SELECT DISTINCT chain, y FROM known WHERE y > (SELECT min(y) FROM yearly)),
totals AS (
    SELECT g.chain, g.y AS sale_year, count(*) FILTER (k.y = g.y) AS store_count,
        CAST(round(coalesce(sum(s) FILTER (k.y = g.y), 0), 2) AS DOUBLE) AS total_sale_dollars,
        CAST(round(coalesce(sum(s) FILTER (k.y = g.y - 1), 0), 2) AS DOUBLE) AS prev_sale_dollars,
        count(*) FILTER (k.y = g.y AND same) AS same_store_count,
        CAST(round(coalesce(sum(s) FILTER (k.y = g.y AND same), 0), 2) AS DOUBLE) AS same_store_sale_dollars,
        CAST(round(coalesce(sum(s) FILTER (k.y = g.y - 1 AND same), 0), 2) AS DOUBLE) AS same_store_prev_sale_dollars
    FROM groups g JOIN (SELECT * FROM known) k ON k.chain IS NOT DISTINCT FROM g.chain AND k.y IN (g.y, g.y - 1),
        LATERAL (SELECT k.opened_on <= make_date(g.y - 1, 1, 1) AND (k.closed_on IS NULL OR year(k.closed_on) > g.y) AS same)
    GROUP BY ALL
)
SELECT chain, sale_year, store_count, total_sale_dollars, prev_sale_dollars,
    (total_sale_dollars - prev_sale_dollars) / nullif(prev_sale_dollars, 0) AS growth,
    same_store_count, same_store_sale_dollars, same_store_prev_sale_dollars,
    (same_store_sale_dollars - same_store_prev_sale_dollars) / nullif(same_store_prev_sale_dollars, 0) AS same_store_growth
FROM totals

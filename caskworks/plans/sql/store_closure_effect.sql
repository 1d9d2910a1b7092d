-- Sales of the three nearest stores in the 90 days before and after each closure (DuckDB).
WITH placed AS (
    SELECT store_number, opened_on, closed_on,
        radians(TRY_CAST(regexp_extract(store_location, '^POINT \((\S+) (\S+)\)$', 1) AS DOUBLE)) AS lon,
        radians(TRY_CAST(regexp_extract(store_location, '^POINT \((\S+) (\S+)\)$', 2) AS DOUBLE)) AS lat
    FROM store_directory
),
pairs AS (
    SELECT a.store_number, a.closed_on, b.store_number AS neighbour,
        2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_km
    FROM placed a JOIN placed b ON b.store_number <> a.store_number
        AND b.opened_on <= a.closed_on - 90 AND (b.closed_on IS NULL OR b.closed_on > a.closed_on + 90)
    WHERE a.lon IS NOT NULL AND a.lat IS NOT NULL AND b.lon IS NOT NULL AND b.lat IS NOT NULL
        AND a.closed_on <= (SELECT max(sale_date) FROM invoice_lines) - 90
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_number ORDER BY distance_km, neighbour) AS INTEGER) AS neighbour_rank FROM pairs
)
SELECT r.store_number, r.neighbour_rank, r.neighbour, r.distance_km,
    CAST(round(coalesce(sum(CAST(l.sale_dollars AS DECIMAL(38, 6))) FILTER (l.sale_date <= r.closed_on), 0), 2) AS DOUBLE) AS sales_before,
    CAST(round(coalesce(sum(CAST(l.sale_dollars AS DECIMAL(38, 6))) FILTER (l.sale_date > r.closed_on), 0), 2) AS DOUBLE) AS sales_after
FROM ranked r LEFT JOIN invoice_lines l ON l.store_number = r.neighbour AND isfinite(l.sale_dollars)
    AND l.sale_date BETWEEN r.closed_on - 89 AND r.closed_on + 90
WHERE r.neighbour_rank <= 3
GROUP BY ALL

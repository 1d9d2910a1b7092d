-- Item pairs held together by at least 20 invoices, with support, confidence and lift (DuckDB).
WITH b AS (
    SELECT DISTINCT substr(invoice_and_item_number, 1, 14) AS inv, item_number FROM invoice_lines
),
total AS (SELECT CAST(count(DISTINCT inv) AS DOUBLE) AS n FROM b),
c AS (SELECT item_number, count(*) AS k FROM b GROUP BY item_number),
p AS (
    SELECT x.item_number AS item_a, y.item_number AS item_b, count(*) AS pair_invoices
    FROM b x JOIN b y ON x.inv = y.inv AND x.item_number < y.item_number
    GROUP BY 1, 2
    HAVING count(*) >= 20
)
SELECT p.item_a, p.item_b, p.pair_invoices,
    p.pair_invoices / total.n AS support,
    p.pair_invoices / ca.k AS confidence,
    (p.pair_invoices / total.n) / ((ca.k / total.n) * (cb.k / total.n)) AS lift
FROM p CROSS JOIN total
JOIN c ca ON ca.item_number = p.item_a
JOIN c cb ON cb.item_number = p.item_b

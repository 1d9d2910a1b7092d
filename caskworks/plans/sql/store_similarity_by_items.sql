-- The three stores whose sales per item are most alike, for each store (DuckDB).
WITH sums AS (
    SELECT store_number, item_number, CAST(sum(CAST(sale_dollars AS DECIMAL(38, 6))) AS DOUBLE) AS s
    FROM invoice_lines WHERE isfinite(sale_dollars) GROUP BY ALL
),
v AS (SELECT * FROM sums WHERE s <> 0),
norms AS (SELECT store_number, sqrt(sum(s * s)) AS norm FROM v GROUP BY ALL),
pairs AS (
    SELECT a.store_number, b.store_number AS similar_store, sum(a.s * b.s) AS product, count(*) AS shared_items
    FROM v a JOIN v b ON a.item_number = b.item_number AND a.store_number <> b.store_number GROUP BY ALL
),
cosines AS (
    SELECT p.store_number, p.similar_store, least(round(p.product / (x.norm * y.norm), 9), 1.0) AS similarity, p.shared_items
    FROM pairs p JOIN norms x ON x.store_number = p.store_number JOIN norms y ON y.store_number = p.similar_store
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_number ORDER BY similarity DESC, similar_store) AS INTEGER) AS sim_rank
    FROM cosines WHERE similarity > 0
)
SELECT store_number, sim_rank, similar_store, similarity, shared_items FROM ranked WHERE sim_rank <= 3

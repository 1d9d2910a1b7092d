"""Approximate queries checked against brute-force answers on the same lines."""

import math

import pytest
from pyspark.sql import functions as F

from caskworks.plans import approx


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/invoice_lines.parquet")


def test_distinct_items_within_ten_percent(spark, medium):
    lines = _lines(spark, medium)
    exact = {r.store_number: r.n for r in lines.groupBy("store_number").agg(F.count_distinct("item_number").alias("n")).collect()}
    for r in approx.approx_distinct_items_per_store(lines).collect():
        assert abs(r.approx_items - exact[r.store_number]) <= 0.1 * exact[r.store_number]


def test_quantiles_within_rank_bounds(spark, medium):
    lines = _lines(spark, medium)
    amounts = {}
    for r in lines.where(F.col("sale_dollars").isNotNull()).select("category", "sale_dollars").collect():
        amounts.setdefault(r.category, []).append(r.sale_dollars)
    for r in approx.approx_amount_quantiles(lines).collect():
        vals = sorted(amounts[r.category])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters(spark, medium):
    lines = _lines(spark, medium)
    n = lines.count()
    counts = {r.item_number: r["count"] for r in lines.groupBy("item_number").count().collect()}
    got = {r.item_number: r.approx_lines for r in approx.approx_top_items(lines).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.009 * n and abs(c - counts[i]) <= 0.001 * n for i, c in got.items())


def test_stratified_sample_sizes_and_repeatability(spark, medium):
    lines = _lines(spark, medium)
    sizes = {r.store_number: r["count"] for r in lines.groupBy("store_number").count().collect()}
    sample = approx.stratified_line_sample(lines, fraction=0.01, seed=7)
    got = {r.store_number: r["count"] for r in sample.groupBy("store_number").count().collect()}
    for store, n in sizes.items():
        assert abs(got.get(store, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = approx.stratified_line_sample(lines.repartition(5), fraction=0.01, seed=7)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert sample.exceptAll(lines).count() == 0


def test_median_invoice_rank_bound(spark, small):
    from caskworks.plans.sales import invoice_totals

    lines = _lines(spark, small)
    totals = {}
    for r in invoice_totals(lines).where(F.col("total_sale_dollars").isNotNull()).collect():
        totals.setdefault(r.store_number, []).append(r.total_sale_dollars)
    for r in approx.approx_median_invoice_by_store(lines).collect():
        vals = sorted(totals[r.store_number])
        n = len(vals)
        assert r.invoice_count == n
        positions = [i + 1 for i, x in enumerate(vals) if x == r.approx_median]
        assert positions and min(abs(p - 0.5 * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.5, 1.0])
def test_stratified_sample_honours_any_fraction(spark, fraction):
    lines = spark.range(8000).selectExpr("id", "id % 4 AS store_number")
    counts = approx.stratified_line_sample(lines, fraction=fraction).groupBy("store_number").count().collect()
    assert all(abs(row["count"] - 2000 * fraction) <= 20 for row in counts) and (len(counts) == 4) == (fraction > 0)


def test_stored_copies_of_a_line_are_drawn_one_by_one(spark):
    copies = spark.range(5000).selectExpr("id AS row_index", "7 AS store_number")
    sample = approx.stratified_line_sample(copies, fraction=0.01, place=["row_index"])
    assert sample.columns == ["store_number"] and abs(sample.count() - 50) <= 22

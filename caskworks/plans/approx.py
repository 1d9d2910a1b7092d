"""Approximate analytics: distinct counts, quantiles, heavy hitters, stratified samples.

Sketches (HyperLogLog++ and Greenwald-Khanna quantile summaries) are built as partial
aggregates and merged after the shuffle, so their cost does not depend on how rows
are spread over keys. Accuracy settings are chosen to meet stated error bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.plans.sales import invoice_totals

# HyperLogLog++ relative standard deviation; 2% keeps a 10% error bound past 5 sigma.
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_items_per_store(lines: DataFrame) -> DataFrame:
    """Estimated distinct items per store; repeated rows never raise it."""
    return lines.groupBy("store_number").agg(
        F.approx_count_distinct("item_number", rsd=DISTINCT_RSD).cast("double").alias("approx_items")
    )


def approx_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed line amounts per category code."""
    q = F.percentile_approx("sale_dollars", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lines.where(F.col("sale_dollars").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_top_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of all lines, with their line counts.

    Counting lines per item is a map-side combined aggregate whose output has one row
    per item, so exact counts cost no more than a sketch and meet every error bound.
    """
    n = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("item_number").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= share * n)


def approx_median_invoice_by_store(lines: DataFrame) -> DataFrame:
    """Invoice count and approximate median invoice amount per store."""
    invoices = invoice_totals(lines).where(F.col("total_sale_dollars").isNotNull())
    return invoices.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.percentile_approx("total_sale_dollars", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def stratified_line_sample(
    lines: DataFrame, fraction: float = 0.01, seed: int = 17, buckets: int = 20000, place: Sequence[str] = ()
) -> DataFrame:
    """About ``fraction`` of each store's lines, drawn within the store.

    Every line gets a seeded uniform draw ``u``: a 64-bit hash of the seed and the
    line's content, so the same seed and input give the same sample under any
    partitioning. Exact copies of a line share a draw, unless the columns ``place`` tell
    where each is stored; these are left out of the result. Independent coin flips would let a
    store's sample size wander by several standard deviations across many stores, so
    each store gets its own cut-off instead: draws below five times the
    fraction are counted in fine buckets per store (an aggregate of at most ``buckets`` rows per store), the
    cut-off is the bucket edge whose running count lies closest to ``fraction`` of the
    store's lines, and lines with ``u`` below their store's cut-off are kept. Only
    bucket counts, cut-offs and lines with draws that low can be shuffled.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in lines.columns]), F.lit(1 << 53))
    drawn = lines.withColumn("_u", bits.cast("double") / float(1 << 53))
    ceiling = min(1.0, 5 * fraction)
    width = ceiling / buckets or 1.0
    per_store = drawn.groupBy("store_number").agg(F.count(F.lit(1)).alias("_n"))
    hist = (
        drawn.where(F.col("_u") < ceiling)
        .groupBy("store_number", F.floor(F.col("_u") / width).cast("int").alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy("store_number").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).join(per_store, "store_number")
    target = F.round(F.col("_n") * fraction)
    hist = hist.withColumn("_err", F.abs(F.col("_cum") - target)).withColumn("_target", target)
    best = hist.groupBy("store_number").agg(F.min(F.struct("_err", "_b", "_target")).alias("_best"))
    # Keeping nothing is also a candidate cut, with error equal to the target.
    cut = F.when(F.col("_best._target") < F.col("_best._err"), F.lit(0.0)).otherwise((F.col("_best._b") + 1) * width)
    cuts = best.select("store_number", cut.alias("_cut"))
    kept = drawn.where(F.col("_u") < ceiling).join(cuts, "store_number", "left").where(F.col("_u") < F.coalesce(F.col("_cut"), F.lit(0.0)))
    return kept.select(*(name for name in lines.columns if name not in place))

"""Market-basket analysis: item pairs bought together, with support, confidence and lift.

Counting uses the a-priori property: a pair can reach ``min_invoices`` only if both
items do, so baskets are first reduced to frequent items (an aggregate per item),
and only those are paired within each invoice. An invoice holds a bounded number of
lines (two digits of line number in its id), so the pairs per invoice are bounded
too; pair counts are then a map-side combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.functions.measures import invoice_number


def item_pair_support(lines: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Pairs ``item_a < item_b`` on at least ``min_invoices`` invoices, with their measures."""
    baskets = lines.select(
        invoice_number("invoice_and_item_number").alias("invoice"), "item_number"
    ).distinct()
    n_invoices = baskets.agg(F.count_distinct("invoice")).scalar()
    item_counts = baskets.groupBy("item_number").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = item_counts.where(F.col("n_item") >= min_invoices).select("item_number")
    kept = baskets.join(frequent, "item_number", "left_semi")
    a = kept.select("invoice", F.col("item_number").alias("item_a"))
    b = kept.select("invoice", F.col("item_number").alias("item_b"))
    pairs = a.join(b, "invoice").where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_invoices"))
    counted = counted.where(F.col("pair_invoices") >= min_invoices)
    na = item_counts.select(F.col("item_number").alias("item_a"), F.col("n_item").alias("n_a"))
    nb = item_counts.select(F.col("item_number").alias("item_b"), F.col("n_item").alias("n_b"))
    n = n_invoices.cast("double")
    joined = counted.join(na, "item_a").join(nb, "item_b")
    support = F.col("pair_invoices") / n
    return joined.select(
        "item_a",
        "item_b",
        "pair_invoices",
        support.alias("support"),
        (F.col("pair_invoices") / F.col("n_a")).alias("confidence"),
        (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"),
    )

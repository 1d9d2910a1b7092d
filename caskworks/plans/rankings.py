"""Rankings: best items per store, Pareto and ABC classes of items, store quartiles.

Per-group top-k uses a window whose ``row_number`` filter Spark turns into a group
limit applied before the shuffle. Global cumulative shares and global ranks use
``running_total``, a range-partitioned running sum, instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, to_cents
from caskworks.operators.prefix import running_total


def _item_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item_number").agg(
        F.coalesce(exact_sum("sale_dollars"), F.lit(0).cast("decimal(38,6)")).alias("_s")
    )


def top_items_per_store(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling items of each store by signed sales, strictly ranked."""
    per_item = lines.groupBy("store_number", "item_number").agg(
        to_cents(F.coalesce(exact_sum("sale_dollars"), F.lit(0).cast("decimal(38,6)"))).alias("total_sale_dollars")
    )
    order = Window.partitionBy("store_number").orderBy(F.desc("total_sale_dollars"), F.asc("item_number"))
    ranked = per_item.withColumn("item_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("item_rank") <= k)


def _cumulative_items(lines: DataFrame) -> DataFrame:
    """Item totals with exact cumulative sums in sales order and the grand total."""
    totals = _item_totals(lines)
    grand = totals.agg(F.sum("_s")).scalar()
    order = [F.desc("_s"), F.asc("item_number")]
    cumulative = running_total(totals, "_s", order, "_cum")
    return cumulative.withColumn("_grand", grand)


def pareto_items(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest leading set of items, by sales, that reaches ``share`` of all sales."""
    cum = _cumulative_items(lines)
    before = (F.col("_cum") - F.col("_s")).cast("double") / F.col("_grand").cast("double")
    return cum.where((F.col("_grand") > 0) & (before < share)).select(
        "item_number",
        to_cents("_s").alias("total_sale_dollars"),
        (F.col("_cum").cast("double") / F.col("_grand").cast("double")).alias("cumulative_share"),
    )


def abc_item_classes(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Class A, B or C for every item by the share of sales ranked ahead of it."""
    cum = _cumulative_items(lines)
    before = (F.col("_cum") - F.col("_s")).cast("double") / F.col("_grand").cast("double")
    klass = (
        F.when(F.col("_grand") <= 0, "C")
        .when(before < a_share, "A")
        .when(before < b_share, "B")
        .otherwise("C")
    )
    return cum.select("item_number", to_cents("_s").alias("total_sale_dollars"), klass.alias("abc_class"))


def store_sales_ntile(lines: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count sales quartiles of stores, top sellers in quartile 1.

    Each store's global position comes from a distributed running count; the tile
    follows arithmetically, with the first ``n mod tiles`` tiles one store larger.
    """
    totals = lines.groupBy("store_number").agg(
        F.coalesce(exact_sum("sale_dollars"), F.lit(0).cast("decimal(38,6)")).alias("_s")
    )
    n = totals.agg(F.count(F.lit(1))).scalar()
    ranked = running_total(totals, F.lit(1), [F.desc("_s"), F.asc("store_number")], "_pos")
    r = F.col("_pos") - 1
    small = F.floor(n / tiles)
    big_tiles = n % tiles
    in_big = big_tiles * (small + 1)
    tile = F.when(r < in_big, F.floor(r / (small + 1)) + 1).otherwise(big_tiles + F.floor((r - in_big) / small) + 1)
    return ranked.select("store_number", to_cents("_s").alias("total_sale_dollars"), tile.cast("int").alias("quartile"))

"""What moves sales: price changes, volume, and items that come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum
from caskworks.sources.tables import ensure_checkpoint_dir


def price_change_impact(catalog: DataFrame, lines: DataFrame, days: int = 28) -> DataFrame:
    """Bottles sold in the ``days`` before and after each catalog price change.

    Changes count if the lines cover all these days. Lines are totalled per item and day once;
    the dates that they cover and the sums around each change come from these totals.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    daily = lines.groupBy("item_number", "sale_date").agg(F.sum("bottles_sold").alias("bottles")).checkpoint()
    by_start = Window.partitionBy("item_number").orderBy("valid_from")
    versions = catalog.dropDuplicates(["item_number", "valid_from"]).select(
        "item_number",
        "valid_from",
        F.lag("state_bottle_retail").over(by_start).alias("old_retail"),
        F.col("state_bottle_retail").alias("new_retail"),
    )
    first, last = daily.agg(F.min("sale_date")).scalar(), daily.agg(F.max("sale_date")).scalar()
    covered = (F.date_sub("valid_from", days) >= first) & (F.date_add("valid_from", days - 1) <= last)
    changes = versions.where((F.col("old_retail") != F.col("new_retail")) & covered)
    after = F.datediff("sale_date", "valid_from")
    around = changes.select("item_number", "valid_from").join(daily, "item_number").where(after.between(-days, days - 1))
    sums = around.groupBy("item_number", "valid_from").agg(
        F.sum(F.when(after < 0, F.col("bottles"))).alias("before"), F.sum(F.when(after >= 0, F.col("bottles"))).alias("after")
    )
    counted = changes.join(sums, ["item_number", "valid_from"], "left").select(
        "item_number",
        "valid_from",
        "old_retail",
        "new_retail",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("bottles_before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("bottles_after"),
    )
    more = F.col("bottles_after") - F.col("bottles_before")
    return counted.select(
        "*",
        F.try_divide(F.col("new_retail") - F.col("old_retail"), "old_retail").alias("price_change"),
        F.when(F.col("bottles_before") > 0, more / F.col("bottles_before")).alias("bottles_change"),
    )


def sales_change_drivers(lines: DataFrame, catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Each category group's change in yearly sales, split into volume, price and range.

    Items sold in both years change by their bottles, at last year's average price, and by
    their price, on this year's bottles. All other items changed the range. The three effects
    add up to the change in sales. Lines are totalled per item and year once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    finite = F.abs("sale_dollars") < float("inf")
    counted = lines.where(F.col("bottles_sold").isNotNull() & finite)
    yearly = counted.groupBy("item_number", F.year("sale_date").alias("sale_year")).agg(
        F.sum("bottles_sold").alias("q"), exact_sum("sale_dollars").alias("s")
    ).checkpoint()
    years = yearly.select("sale_year").distinct()
    following = years.select((F.col("sale_year") + 1).alias("sale_year"))
    none = F.lit(0)
    now = yearly.select("item_number", "sale_year", "q", "s", none.alias("q0"), none.cast("decimal(38,6)").alias("s0"))
    before = yearly.select(
        "item_number",
        (F.col("sale_year") + 1).alias("sale_year"),
        none.alias("q"),
        none.cast("decimal(38,6)").alias("s"),
        F.col("q").alias("q0"),
        F.col("s").alias("s0"),
    )
    both = now.unionByName(before).groupBy("item_number", "sale_year").agg(*(F.sum(c).alias(c) for c in ("q", "s", "q0", "s0")))
    both = both.join(years, "sale_year", "left_semi").join(following, "sale_year", "left_semi")

    latest = catalog.groupBy("item_number").agg(F.max(F.struct("valid_from", "category"))["category"].alias("category"))
    grouped = both.join(latest, "item_number", "left").join(groups.select("category", "category_group"), "category", "left")
    stays = (F.col("q0") > 0) & (F.col("q") > 0)
    s, s0 = F.col("s").cast("double"), F.col("s0").cast("double")
    at_old_price = F.try_divide(F.col("q") * s0, F.col("q0"))
    effects = {
        "volume_effect": F.when(stays, at_old_price - s0),
        "price_effect": F.when(stays, s - at_old_price),
        "range_effect": F.when(~stays, s - s0),
    }
    return grouped.groupBy("category_group", "sale_year").agg(
        F.round(F.sum("s0"), 2).cast("double").alias("prev_sale_dollars"),
        F.round(F.sum("s"), 2).cast("double").alias("sale_dollars"),
        *(F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 2).alias(name) for name, effect in effects.items()),
    )

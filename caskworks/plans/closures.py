"""Whether the neighbours of a closed store take over its sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, to_cents
from caskworks.operators.nearest import nearest_places

POINT = r"^POINT \((\S+) (\S+)\)$"


def located_stores(stores: DataFrame) -> DataFrame:
    """Directory stores whose location reads ``POINT (longitude latitude)``."""
    degrees = [F.regexp_extract("store_location", POINT, i).try_cast("double") for i in (1, 2)]
    placed = stores.select("store_number", "opened_on", "closed_on", degrees[0].alias("longitude"), degrees[1].alias("latitude"))
    return placed.where((F.abs("longitude") <= 180) & (F.abs("latitude") <= 90))


def store_closure_effect(stores: DataFrame, lines: DataFrame, days: int = 90, k: int = 3) -> DataFrame:
    """Sales of the ``k`` nearest stores in the ``days`` before and after each closure.

    Closures count once the lines cover the days after them; neighbours must have traded for
    all the days before and after. Lines are totalled per store and day before they meet the
    closures, so a closure reads a few hundred rows however many lines its neighbours have.
    """
    placed = located_stores(stores)
    last_day = lines.agg(F.max("sale_date")).scalar()
    closed_on = F.col("asked.closed_on")
    open_throughout = (
        (F.col("place.store_number") != F.col("asked.store_number"))
        & (F.col("place.opened_on") <= F.date_sub(closed_on, days))
        & (F.col("place.closed_on").isNull() | (F.col("place.closed_on") > F.date_add(closed_on, days)))
    )
    closures = placed.where(F.col("closed_on") <= F.date_sub(last_day, days))
    pairs = nearest_places(closures, placed, "store_number", k, open_throughout).select(
        F.col("asked.store_number").alias("store_number"),
        F.col("rank").cast("int").alias("neighbour_rank"),
        F.col("place.store_number").alias("neighbour"),
        "distance_km",
        closed_on.alias("closed_on"),
    )
    daily = lines.groupBy(F.col("store_number").alias("neighbour"), "sale_date").agg(exact_sum("sale_dollars").alias("sales"))
    after = F.datediff("sale_date", "closed_on")
    around = pairs.join(daily, "neighbour").where(after.between(1 - days, days))
    sums = around.groupBy("store_number", "neighbour_rank").agg(
        F.sum(F.when(after <= 0, F.col("sales"))).alias("before"), F.sum(F.when(after > 0, F.col("sales"))).alias("after")
    )
    nothing = F.lit(0).cast("decimal(38,6)")
    return pairs.join(sums, ["store_number", "neighbour_rank"], "left").select(
        "store_number",
        "neighbour_rank",
        "neighbour",
        "distance_km",
        to_cents(F.coalesce("before", nothing)).alias("sales_before"),
        to_cents(F.coalesce("after", nothing)).alias("sales_after"),
    )

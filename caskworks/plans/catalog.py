"""Product catalog versions: the version in force on a date, and matching lines to it.

The catalog holds one row per item price version; a version applies from its
``valid_from`` until the item's next version. Matching a line to its version is an
as-of join, expressed here as an equi-join on the item plus a validity-interval
filter, so each line meets only its own item's few versions. A hot item is handled by
adaptive skew-join splitting; a small catalog is broadcast by the planner when its
measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _versions(catalog: DataFrame) -> DataFrame:
    """One row per (item, valid_from) with the start of the next version as ``valid_to``."""
    unique = catalog.dropDuplicates(["item_number", "valid_from"])
    nxt = F.lead("valid_from").over(Window.partitionBy("item_number").orderBy("valid_from"))
    return unique.withColumn("valid_to", nxt)


def price_versions(catalog: DataFrame) -> DataFrame:
    """Item versions with ``valid_to``, the start of the next one, and ``is_first``."""
    first = F.lag("valid_from").over(Window.partitionBy("item_number").orderBy("valid_from")).isNull()
    return _versions(catalog).withColumn("is_first", first)


def catalog_current_version(catalog: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """For each item, its catalog row with the latest ``valid_from`` on or before ``as_of``."""
    cols = catalog.columns
    rest = [c for c in cols if c not in ("item_number", "valid_from")]
    started = catalog.where(F.col("valid_from") <= F.lit(as_of).cast("date"))
    latest = started.groupBy("item_number").agg(F.max(F.struct("valid_from", *rest)).alias("_v"))
    return latest.select("item_number", *[F.col(f"_v.{c}").alias(c) for c in ["valid_from", *rest]]).select(*cols)


def price_asof_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line with the catalog version in force on its sale date and a price check."""
    versions = _versions(catalog).select(
        "item_number",
        F.col("valid_from").alias("catalog_valid_from"),
        "valid_to",
        F.col("state_bottle_cost").alias("catalog_cost"),
        F.col("state_bottle_retail").alias("catalog_retail"),
    )
    left = lines.select(
        "invoice_and_item_number", "loaded_at", "item_number", "sale_date", "state_bottle_cost", "state_bottle_retail"
    ).alias("l")
    right = versions.alias("v")
    in_force = (
        (F.col("l.item_number") == F.col("v.item_number"))
        & (F.col("l.sale_date") >= F.col("v.catalog_valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("l.sale_date") < F.col("v.valid_to")))
    )
    joined = left.join(right, in_force, "left")
    unknown = (
        F.col("v.catalog_valid_from").isNull()
        | F.col("l.state_bottle_cost").isNull()
        | F.col("l.state_bottle_retail").isNull()
    )
    matches = (F.col("l.state_bottle_cost") == F.col("catalog_cost")) & (
        F.col("l.state_bottle_retail") == F.col("catalog_retail")
    )
    return joined.select(
        "l.invoice_and_item_number",
        "l.loaded_at",
        "catalog_valid_from",
        "catalog_cost",
        "catalog_retail",
        F.when(~unknown, matches).alias("price_matches"),
    )

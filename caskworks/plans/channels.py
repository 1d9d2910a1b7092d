"""Sales next to facts about stores and counties that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum_or_zero, to_cents


def sales_by_licence_class(lines: DataFrame, licences: DataFrame) -> DataFrame:
    """Yearly sales per licence class that the store held on the day of the sale.

    Terms may overlap: the one that started last holds, the largest number among those. Lines
    are totalled per store and day first, so a line cannot be counted for two licences.
    """
    daily = lines.groupBy("store_number", "sale_date").agg(F.count("*").alias("n"), exact_sum_or_zero("sale_dollars").alias("sales"))
    terms = licences.select(F.col("store_number").alias("holder"), "valid_from", "valid_to", "licence_number", "licence_class")
    in_force = (
        (F.col("store_number") == F.col("holder"))
        & (F.col("valid_from") <= F.col("sale_date"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("sale_date")))
    )
    held = daily.join(terms, in_force, "left").groupBy("store_number", "sale_date", "n", "sales")
    held = held.agg(F.max(F.struct("valid_from", "licence_number", "licence_class"))["licence_class"].alias("class"))
    channel = F.upper(F.regexp_replace("class", r"(?U)^\s+|\s+$", ""))
    yearly = held.groupBy(channel.alias("channel"), F.year("sale_date").alias("sale_year")).agg(
        F.count_distinct("store_number").alias("store_count"),
        F.sum("n").alias("line_count"),
        F.sum("sales").alias("sales"),
    )
    year = F.sum("sales").over(Window.partitionBy("sale_year"))
    return yearly.select(
        "channel",
        "sale_year",
        "store_count",
        "line_count",
        to_cents("sales").alias("total_sale_dollars"),
        F.when(year != 0, F.col("sales").cast("double") / year.cast("double")).alias("year_share"),
    )


def county_sales_per_capita(lines: DataFrame, population: DataFrame) -> DataFrame:
    """Yearly sales and litres per inhabitant of each county.

    A year takes the county's latest population estimate up to then that is known.
    """
    yearly = lines.groupBy("county_number", F.year("sale_date").alias("sale_year")).agg(
        to_cents(exact_sum_or_zero("sale_dollars")).alias("total_sale_dollars"),
        to_cents(exact_sum_or_zero("volume_sold_liters")).alias("total_liters"),
    )
    known = population.where("population IS NOT NULL").select(F.col("county_number").alias("county"), "estimate_year", "population")
    so_far = (F.col("county_number") == F.col("county")) & (F.col("estimate_year") <= F.col("sale_year"))
    people = F.max(F.struct("estimate_year", "population"))["population"]
    counted = yearly.join(known, so_far, "left").groupBy(*yearly.columns).agg(people.cast("bigint").alias("population"))
    return counted.select(
        "*",
        F.try_divide("total_sale_dollars", "population").alias("dollars_per_person"),
        F.try_divide("total_liters", "population").alias("liters_per_person"),
    )

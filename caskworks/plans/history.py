"""How facts about past days change: store names over time, months after their close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum_or_zero, to_cents
from caskworks.functions.text import fold_name
from caskworks.operators.repeated import group_repeated

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def store_name_history(lines: DataFrame) -> DataFrame:
    """The name each store traded under, with the first and last day of each period.

    A day's name is the one on most of the store's lines (the first in code-point order of
    several), without regard to case and spacing. Lines are counted per store, day and name
    first, so the windows see days, not lines.
    """
    named = lines.select("store_number", "sale_date", fold_name("store_name").alias("name")).where("name <> ''")
    counts = named.groupBy("store_number", "sale_date", "name").agg(F.count("*").alias("n"))
    daily = counts.groupBy("store_number", "sale_date").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("store_name"))
    by_day = Window.partitionBy("store_number").orderBy("sale_date")
    starts = daily.withColumn("before", F.lag("store_name").over(by_day)).where("before IS NULL OR before <> store_name")
    return starts.select(
        "store_number",
        F.col("sale_date").alias("valid_from"),
        F.date_sub(F.lead("sale_date").over(by_day), 1).alias("valid_to"),
        "store_name",
    )


def month_close_restatement(lines: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's sales as known when its books closed, and as known now.

    A month closes at the end of the day, in UTC, ``close_days`` after its last one. Lines
    that were delivered again count once, from their first arrival; months that have not
    closed by the last load are left out.
    """
    arrived = group_repeated(lines, ["sale_date", "sale_dollars"]).agg(F.unix_micros(F.min("loaded_at")).alias("arrived"))
    close = (F.unix_date(F.last_day("sale_date")) + close_days + 1).cast("long") * DAY_MICROS
    timed = arrived.select(F.trunc("sale_date", "month").alias("month"), close.alias("close"), "sale_dollars", "arrived")
    in_time = F.col("arrived") < F.col("close")
    months = timed.groupBy("month", "close").agg(
        to_cents(exact_sum_or_zero(F.when(in_time, F.col("sale_dollars")))).alias("closed_sale_dollars"),
        to_cents(exact_sum_or_zero("sale_dollars")).alias("final_sale_dollars"),
        F.count(F.when(~in_time, 1)).alias("late_lines"),
    )
    last_load = lines.agg(F.unix_micros(F.max("loaded_at"))).scalar()
    return months.where(F.col("close") <= last_load).select(
        "month",
        "closed_sale_dollars",
        "final_sale_dollars",
        F.round(F.col("final_sale_dollars") - F.col("closed_sale_dollars"), 2).alias("restatement"),
        "late_lines",
    )

"""Sales reporting over invoice lines: per store, day, month, week, geography and category.

All money is summed exactly (see ``caskworks.functions.aggregates``). Lines are
aggregated to the reporting grain first; windows and joins then run on those small
aggregates, never on raw lines, so a store holding a large share of all lines costs
one partial aggregate, not one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, money_total, to_cents
from caskworks.functions.casts import lenient_int
from caskworks.functions.measures import invoice_number


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast("decimal(38,6)"))


def _ratio(num, den):
    """num / den as double; NULL when den is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _with_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines (already reduced per category) labelled with their category group.

    The group table is keyed by category; the planner broadcasts it when its measured
    size is small and shuffles otherwise.
    """
    return lines.join(groups.select("category", "category_group"), "category", "left")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per invoice: store, date, line count, signed sales and bottles."""
    return lines.groupBy(invoice_number("invoice_and_item_number").alias("invoice_number")).agg(
        F.min("store_number").alias("store_number"),
        F.min("sale_date").alias("sale_date"),
        F.count(F.lit(1)).alias("line_count"),
        money_total("sale_dollars").alias("total_sale_dollars"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
    )


def liters_by_county(lines: DataFrame) -> DataFrame:
    """Volume sold per county and sale year, in litres and gallons."""
    return lines.groupBy("county_number", F.year("sale_date").alias("sale_year")).agg(
        money_total("volume_sold_liters").alias("total_liters"),
        money_total("volume_sold_gallons").alias("total_gallons"),
    )


def returns_by_store(lines: DataFrame) -> DataFrame:
    """Return lines, bottles and dollars per store, and the share of lines that are returns."""
    is_return = (F.col("bottles_sold") < 0) | (F.col("sale_dollars") < 0)
    out = lines.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(is_return, True)).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("bottles_sold") < 0, -F.col("bottles_sold"))), F.lit(0))
        .cast("bigint")
        .alias("returned_bottles"),
        to_cents(_zero_if_null(exact_sum(F.when(F.col("sale_dollars") < 0, -F.col("sale_dollars"))))).alias(
            "returned_dollars"
        ),
    )
    return out.withColumn("return_rate", F.col("return_lines") / F.col("line_count"))


def canonical_store_summary(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store number under the directory's current name, city and county."""
    per_store = lines.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("line_count"), money_total("sale_dollars").alias("total_sale_dollars")
    )
    directory = stores.select("store_number", "store_name", "city", "county")
    return per_store.join(directory, "store_number", "left").select(
        "store_number", "store_name", "city", "county", "line_count", "total_sale_dollars"
    )


def county_key(col: str = "county"):
    """County name trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def county_sales_normalized(lines: DataFrame) -> DataFrame:
    """Stores, lines and sales per cleaned county name."""
    return lines.groupBy(county_key().alias("county_key")).agg(
        F.count_distinct("store_number").alias("store_count"),
        F.count(F.lit(1)).alias("line_count"),
        money_total("sale_dollars").alias("total_sale_dollars"),
    )


def store_activity_span(lines: DataFrame) -> DataFrame:
    """First and last sale date, active days and line count per store."""
    per_day = lines.groupBy("store_number", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("store_number").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("line_count"),
    )


def dormant_stores(lines: DataFrame, stores: DataFrame, idle_days: int = 90) -> DataFrame:
    """Active stores with no purchase in the last ``idle_days`` days of the data, or none at all."""
    max_date = lines.agg(F.max("sale_date")).scalar()
    last = lines.groupBy("store_number").agg(F.max("sale_date").alias("last_sale_date"))
    active = stores.where(F.col("store_status") == "A").select("store_number")
    joined = active.join(last, "store_number", "left")
    idle = F.datediff(max_date, F.col("last_sale_date"))
    return joined.where(F.col("last_sale_date").isNull() | (idle > idle_days)).select(
        "store_number", "last_sale_date", idle.cast("int").alias("days_idle")
    )


def bottle_size_mix(lines: DataFrame) -> DataFrame:
    """Lines, bottles and sales per bottle size, with each size's share of all sales."""
    per_size = lines.groupBy("bottle_volume_ml").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
        _zero_if_null(exact_sum("sale_dollars")).alias("_s"),
    )
    grand = per_size.agg(F.sum("_s")).scalar()
    return per_size.select(
        "bottle_volume_ml",
        "line_count",
        "total_bottles_sold",
        to_cents("_s").alias("total_sale_dollars"),
        _ratio(F.col("_s"), grand).alias("sales_share"),
    )


def basket_size_by_store(lines: DataFrame) -> DataFrame:
    """Invoices per store, average lines per invoice and average invoice amount."""
    per_invoice = lines.groupBy("store_number", invoice_number("invoice_and_item_number").alias("inv")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum("sale_dollars").alias("s")
    )
    per_store = per_invoice.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("n").cast("bigint").alias("line_count"),
        _zero_if_null(F.sum("s")).alias("_s"),
    )
    return per_store.select(
        "store_number",
        "invoice_count",
        "line_count",
        (F.col("line_count") / F.col("invoice_count")).alias("avg_lines_per_invoice"),
        (F.col("_s").cast("double") / F.col("invoice_count")).alias("avg_invoice_dollars"),
    )


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Lines, signed sales, bottles and litres per store and day."""
    return lines.groupBy("store_number", "sale_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_total("sale_dollars").alias("total_sale_dollars"),
        F.sum("bottles_sold").cast("bigint").alias("total_bottles_sold"),
        money_total("volume_sold_liters").alias("total_liters"),
    )


def monthly_store_trend(lines: DataFrame) -> DataFrame:
    """Monthly sales per store with the previous calendar month's sales and the growth rate."""
    monthly = lines.groupBy("store_number", F.trunc("sale_date", "month").alias("month")).agg(
        to_cents(_zero_if_null(exact_sum("sale_dollars"))).alias("total_sale_dollars")
    )
    by_month = Window.partitionBy("store_number").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev = F.when(prev_month == F.add_months("month", -1), F.lag("total_sale_dollars").over(by_month))
    out = monthly.withColumn("prev_sale_dollars", prev)
    growth = F.when(
        F.col("prev_sale_dollars") != 0,
        (F.col("total_sale_dollars") - F.col("prev_sale_dollars")) / F.col("prev_sale_dollars"),
    )
    return out.withColumn("growth", growth)


def weekly_sales_yoy(lines: DataFrame) -> DataFrame:
    """Statewide sales per ISO week against the same ISO week one ISO year earlier."""
    weekly = lines.groupBy(
        F.extract(F.lit("YEAROFWEEK"), F.col("sale_date")).cast("int").alias("iso_year"),
        F.weekofyear("sale_date").cast("int").alias("iso_week"),
    ).agg(money_total("sale_dollars").alias("total_sale_dollars"))
    same_week = Window.partitionBy("iso_week").orderBy("iso_year")
    prior = F.when(
        F.lag("iso_year").over(same_week) == F.col("iso_year") - 1, F.lag("total_sale_dollars").over(same_week)
    )
    out = weekly.withColumn("prior_year_sale_dollars", prior)
    change = F.when(
        F.col("prior_year_sale_dollars") != 0, F.col("total_sale_dollars") / F.col("prior_year_sale_dollars") - 1
    )
    return out.withColumn("yoy_change", change)


def cumulative_sales_ytd(lines: DataFrame) -> DataFrame:
    """Per store and day: the day's sales and the running year-to-date total."""
    daily = lines.groupBy("store_number", "sale_date").agg(_zero_if_null(exact_sum("sale_dollars")).alias("_s"))
    year_so_far = (
        Window.partitionBy("store_number", F.year("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "store_number",
        "sale_date",
        to_cents("_s").alias("day_sale_dollars"),
        to_cents(F.sum("_s").over(year_so_far)).alias("ytd_sale_dollars"),
    )


def rollup_county_city_store(lines: DataFrame) -> DataFrame:
    """Sales and lines at store, city, county and grand-total levels in one result.

    Lines are first reduced to one row per (county, city, store); only those rows are then
    totalled per level. The grand total is there even if there are no lines.
    """
    finest = lines.groupBy("county", "city", "store_number").agg(
        exact_sum("sale_dollars").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    totals = [
        to_cents(F.sum("_s")).alias("total_sale_dollars"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("line_count"),
    ]
    keys = [F.col("county"), F.col("city"), F.col("store_number")]
    level = F.grouping("county") + F.grouping("city") + F.grouping("store_number")
    levels = finest.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(level.cast("int").alias("level"), *totals)
    return levels.unionByName(finest.agg(F.lit(3).alias("level"), *totals), allowMissingColumns=True)


def pivot_category_by_year(
    lines: DataFrame, groups: DataFrame, years: Sequence[int] = (2021, 2022, 2023, 2024)
) -> DataFrame:
    """Yearly sales per category group, one column per year.

    The pivot values are given, so Spark needs no extra job to discover them.
    """
    per_cat_year = lines.groupBy("category", F.year("sale_date").alias("y")).agg(exact_sum("sale_dollars").alias("_s"))
    labelled = _with_group(per_cat_year, groups)
    pivoted = labelled.groupBy("category_group").pivot("y", list(years)).agg(F.sum("_s"))
    return pivoted.select(
        "category_group", *[to_cents(F.col(str(y))).alias(f"sales_{y}") for y in years]
    )


def category_share_by_county(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Each category group's sales and share of sales within each county."""
    per_cat = lines.groupBy("county_number", "category").agg(exact_sum("sale_dollars").alias("_s"))
    per_group = _with_group(per_cat, groups).groupBy("county_number", "category_group").agg(
        _zero_if_null(F.sum("_s")).alias("_s")
    )
    county = F.sum("_s").over(Window.partitionBy("county_number"))
    return per_group.select(
        "county_number",
        "category_group",
        to_cents("_s").alias("total_sale_dollars"),
        _ratio(F.col("_s"), county).alias("county_share"),
    )


def vendor_share_by_category(lines: DataFrame) -> DataFrame:
    """Each vendor's sales and share of sales within each category code."""
    vendor = lenient_int("vendor_number", lines.schema["vendor_number"].dataType)
    per_vendor = lines.groupBy("category", vendor.alias("vendor_number")).agg(
        _zero_if_null(exact_sum("sale_dollars")).alias("_s")
    )
    category = F.sum("_s").over(Window.partitionBy("category"))
    return per_vendor.select(
        "category",
        "vendor_number",
        to_cents("_s").alias("total_sale_dollars"),
        _ratio(F.col("_s"), category).alias("category_share"),
    )


def vendor_rank_by_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """The best-selling vendors of each year; ties share a rank, so a year may list more than ``k``."""
    vendor = lenient_int("vendor_number", lines.schema["vendor_number"].dataType)
    per_vendor = lines.groupBy(F.year("sale_date").alias("sale_year"), vendor.alias("vendor_number")).agg(
        money_total("sale_dollars").alias("total_sale_dollars")
    )
    by_sales = Window.partitionBy("sale_year").orderBy(F.desc_nulls_last("total_sale_dollars"))
    ranked = per_vendor.withColumn("sales_rank", F.rank().over(by_sales).cast("int"))
    return ranked.where(F.col("sales_rank") <= k)


def markup_by_category(lines: DataFrame) -> DataFrame:
    """Mean, lowest and highest ratio of unit price to unit cost per category name."""
    priced = (F.col("state_bottle_cost") > 0) & F.col("state_bottle_retail").isNotNull()
    markup = F.when(priced, F.col("state_bottle_retail") / F.col("state_bottle_cost"))
    return lines.groupBy("category_name").agg(
        F.count(markup).alias("priced_lines"),
        F.avg(markup).alias("avg_markup"),
        F.min(markup).alias("min_markup"),
        F.max(markup).alias("max_markup"),
    )


def sales_spike_days(lines: DataFrame, lookback_days: int = 28, min_days: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Store days whose sales exceed the mean of the store's previous ``lookback_days`` by ``sigmas`` deviations."""
    daily = lines.groupBy("store_number", "sale_date").agg(
        to_cents(_zero_if_null(exact_sum("sale_dollars"))).alias("day_sale_dollars")
    )
    day_no = F.datediff(F.col("sale_date"), F.lit("1970-01-01"))
    baseline = Window.partitionBy("store_number").orderBy(day_no).rangeBetween(-lookback_days, -1)
    scored = daily.select(
        "store_number",
        "sale_date",
        "day_sale_dollars",
        F.count(F.lit(1)).over(baseline).alias("_days"),
        F.avg("day_sale_dollars").over(baseline).alias("baseline_mean"),
        F.stddev_pop("day_sale_dollars").over(baseline).alias("baseline_std"),
    )
    spike = F.col("day_sale_dollars") > F.col("baseline_mean") + sigmas * F.col("baseline_std")
    return scored.where((F.col("_days") >= min_days) & spike).drop("_days")

"""Data-quality checks on invoice lines: profiles, validation, duplicates, dangling keys.

Each check reduces the lines as early as possible (a partial aggregate before any
shuffle) and joins dimension tables only after that reduction, so joins see one row
per key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, exact_weighted_sum, money_total
from caskworks.functions.casts import lenient_cast
from caskworks.functions.measures import round_half_up
from caskworks.functions.text import fold_name
from caskworks.operators.repeated import group_repeated
from caskworks.plans.summary import enrich_lines, typed_lines
from caskworks.schema import CAST_TYPES, INPUT_COLUMNS, SUMMARY_KEYS


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column.

    Each column is profiled by its own aggregate over that column alone, so the scan
    reads one column per branch and duplicate values collapse map-side before the
    shuffle; the branches are unioned into one row per column.
    """
    parts = []
    for name in df.columns:
        per_value = df.select(F.col(name).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(
                F.lit(name).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count("v").cast("bigint").alias("distinct_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_arrivals(lines: DataFrame, key: str = "invoice_and_item_number", loaded: str = "loaded_at") -> DataFrame:
    """One full row per ``key``: the earliest loaded copy, plus ``copies``, its row count.

    The minimum of a struct led by the load time picks the earliest row (ties broken
    by the remaining columns). Most keys have one row, so the rows are brought together
    by key first: comparing them before that would sort the whole table twice.
    """
    others = [c for c in lines.columns if c not in (key, loaded)]
    earliest = F.min(F.struct(F.col(loaded), *[F.col(c) for c in others])).alias("_row")
    grouped = lines.repartition(key).groupBy(key).agg(earliest, F.count(F.lit(1)).alias("copies"))
    return grouped.select(key, *[F.col(f"_row.{c}").alias(c) for c in [loaded, *others]], "copies").select(
        *lines.columns, "copies"
    )


def distinct_invoice_lines(deduped: DataFrame) -> DataFrame:
    """Line id, its first load time and its number of copies, from :func:`first_arrivals`."""
    return deduped.select(
        "invoice_and_item_number", F.col("loaded_at").alias("first_loaded_at"), "copies"
    )


def _cast_failures(lines: DataFrame) -> list[Column]:
    source_types = {f.name: f.dataType for f in lines.schema.fields}
    checks = []
    for name in INPUT_COLUMNS:
        value = F.col(name)
        bad = value.isNull()
        if name in CAST_TYPES:
            bad = bad | lenient_cast(name, CAST_TYPES[name], source_types[name]).isNull()
        if name == "bottle_volume_ml":
            bad = bad | (lenient_cast(name, "int", source_types[name]) <= 0)
        checks.append(F.when(bad, F.lit(name)))
    return checks


def validate_lines(lines: DataFrame, id_columns: tuple[str, ...] = ("invoice_and_item_number", "loaded_at")) -> DataFrame:
    """Every line with ``is_valid`` and ``bad_columns``, the failing input columns in order.

    A column fails when it is NULL, when a non-NULL value does not survive its lenient
    cast, or, for the bottle volume, when it is not positive. All other columns of the
    line are kept so that callers can route whole rows to a clean or quarantine table.
    """
    bad = F.filter(F.array(*_cast_failures(lines)), lambda c: c.isNotNull())
    checked = lines.withColumn("bad_columns", bad)
    return checked.withColumn("is_valid", F.size("bad_columns") == 0)


def split_lines(lines: DataFrame, clean: str, quarantine: str, location: str) -> DataFrame:
    """Write valid lines to table ``clean`` and the others to table ``quarantine``.

    Both are written to a new folder ``location``, one after the other, so no task has to sort
    its lines by table. Returns all lines as stored, with the columns of :func:`validate_lines`.
    """
    spark = lines.sparkSession
    checked = validate_lines(lines)
    columns = checked.drop("is_valid").schema
    for name, folder, wanted in ((clean, "is_valid=true", F.col("is_valid")), (quarantine, "is_valid=false", ~F.col("is_valid"))):
        checked.where(wanted).drop("is_valid").write.parquet(f"{location}/{folder}")
        spark.catalog.createTable(name, path=f"{location}/{folder}", source="parquet", schema=columns)
    valid = spark.read.table(clean).withColumn("is_valid", F.lit(True))
    return valid.unionByName(spark.read.table(quarantine).withColumn("is_valid", F.lit(False)))


def validation_verdicts(checked: DataFrame) -> DataFrame:
    """The identifying columns and the verdict of :func:`validate_lines`."""
    return checked.select("invoice_and_item_number", "loaded_at", "is_valid", "bad_columns")


def lines_missing_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items sold on lines but absent from the catalog, with line count and sales."""
    per_item = lines.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("line_count"), money_total("sale_dollars").alias("total_sale_dollars")
    )
    known = catalog.select("item_number").distinct()
    return per_item.join(known, "item_number", "left_anti")


def lines_missing_store(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores on lines without a directory entry, with line count and date range."""
    per_store = lines.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return per_store.join(stores.select("store_number"), "store_number", "left_anti")


def store_name_variants(lines: DataFrame) -> DataFrame:
    """Per store: exact and cleaned spellings of its name, and the most used one."""
    per_name = lines.groupBy("store_number", "store_name").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("store_name").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("neg"), F.col("store_name").alias("name"))))
    return per_name.groupBy("store_number").agg(
        F.count("store_name").alias("raw_variants"),
        F.count_distinct(fold_name("store_name")).alias("clean_variants"),
        top.getField("name").alias("top_name"),
    )


def category_name_variants(lines: DataFrame) -> DataFrame:
    """Per category code, the sorted distinct names lines carry for it."""
    pairs = lines.where(F.col("category").isNotNull()).select("category", "category_name").distinct()
    names = F.array_sort(F.collect_list("category_name"))
    return pairs.groupBy("category").agg(names.alias("names")).select(
        "category", F.size("names").alias("name_count"), "names"
    )


def summary_diff(lines: DataFrame, loaded: str = "loaded_at") -> DataFrame:
    """Summary rows whose sales or bottles change when repeated deliveries are dropped.

    Lines identical in every column but the load time are counted once per distinct
    row (``copies``), so raw and deduplicated totals come out of the same aggregation:
    raw sums weight each distinct row by its copies, deduplicated sums by one.
    """
    distinct_rows = group_repeated(lines, INPUT_COLUMNS, [loaded]).agg(F.count(F.lit(1)).alias("copies"))
    enriched = enrich_lines(typed_lines(distinct_rows, keep=("copies",)))
    totals = enriched.groupBy(*SUMMARY_KEYS).agg(
        exact_weighted_sum("sale_dollars", "copies").alias("_raw_sale"),
        exact_sum("sale_dollars").alias("_dedup_sale"),
        F.sum(F.col("bottles_sold").cast("bigint") * F.col("copies")).alias("raw_bottles_sold"),
        F.sum(F.col("bottles_sold").cast("bigint")).alias("dedup_bottles_sold"),
    )
    result = totals.select(
        *SUMMARY_KEYS,
        F.round("_raw_sale", 2).cast("double").alias("raw_sale_dollars"),
        F.round("_dedup_sale", 2).cast("double").alias("dedup_sale_dollars"),
        "raw_bottles_sold",
        "dedup_bottles_sold",
    )
    changed = ~F.col("raw_sale_dollars").eqNullSafe(F.col("dedup_sale_dollars")) | ~F.col(
        "raw_bottles_sold"
    ).eqNullSafe(F.col("dedup_bottles_sold"))
    return result.where(changed)


def unit_price_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose amount differs from unit price times signed quantity by over half a cent."""
    expected = round_half_up(F.col("state_bottle_retail") * F.col("bottles_sold"), 2)
    complete = (
        F.col("state_bottle_retail").isNotNull() & F.col("bottles_sold").isNotNull() & F.col("sale_dollars").isNotNull()
    )
    return (
        lines.where(complete)
        .select("invoice_and_item_number", "loaded_at", "sale_dollars", expected.alias("expected_dollars"))
        .withColumn("difference", F.col("sale_dollars") - F.col("expected_dollars"))
        .where(F.abs(F.col("difference")) > 0.005)
    )


def below_cost_lines(lines: DataFrame) -> DataFrame:
    """Lines whose enriched gross margin is negative."""
    keep = ("invoice_and_item_number", "loaded_at", "store_number")
    enriched = enrich_lines(typed_lines(lines, keep=keep))
    return enriched.where(F.col("revenue_dollars") < 0).select(*keep, "cost_dollars", "revenue_dollars")


def late_arrivals(lines: DataFrame, late_days: int = 3) -> DataFrame:
    """Per UTC load date: lines, lines loaded ``late_days`` or more after the sale, longest delay."""
    tz = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    load_date = F.to_date(F.to_utc_timestamp(F.col("loaded_at"), tz))
    delays = lines.select(load_date.alias("load_date"), F.datediff(load_date, F.col("sale_date")).alias("d"))
    return delays.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("d") >= late_days, True)).alias("late_lines"),
        F.max("d").cast("int").alias("max_delay_days"),
    )


def price_versions_per_item(lines: DataFrame) -> DataFrame:
    """Each distinct unit cost and price of an item, with first and last sale dates."""
    return lines.groupBy("item_number", "state_bottle_cost", "state_bottle_retail").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("line_count"),
    )

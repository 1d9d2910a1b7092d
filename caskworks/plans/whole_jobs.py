"""Whole jobs from the sales table to stored summaries and answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import money_total, quantity_sum
from caskworks.operators.ordering import sort_columns, top_k
from caskworks.operators.repeated import group_repeated
from caskworks.plans.catalog import price_versions
from caskworks.plans.summary import load_table
from caskworks.schema import INPUT_COLUMNS
from caskworks.sources.tables import read_table

#: For each analyst question: what it ranks, by which total, and whether the highest come first.
QUESTIONS = {
    "top_retailers": ("store_name", "total_sale_dollars", True),
    "popular_categories": ("category_name", "total_bottles_sold", True),
    "lowest_vendors": ("vendor_number", "total_sale_dollars", False),
}


#: Columns of a line that its repair reads or changes.
REPAIR_COLUMNS = (
    "store_number",
    "store_name",
    "item_number",
    "item_description",
    "sale_date",
    "category",
    "category_name",
    "vendor_number",
    "bottle_volume_ml",
    "state_bottle_cost",
    "state_bottle_retail",
)


def answers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` answers to each analyst question, from a stored summary."""
    found = None
    for question, (key, measure, descending) in QUESTIONS.items():
        totals = summary.groupBy(key).agg(
            money_total("total_sale_dollars").alias("total_sale_dollars"),
            quantity_sum("total_bottles_sold").alias("total_bottles_sold"),
        )
        # The window numbers the k rows that are left.
        place = Window.partitionBy("question").orderBy(*sort_columns(measure, descending, (key,)))
        ranked = top_k(totals, measure, k, descending, (key,)).withColumn("question", F.lit(question))
        part = ranked.select(
            "question",
            F.row_number().over(place).cast("int").alias("answer_rank"),
            F.col(key).cast("string").alias("answer"),
            "total_sale_dollars",
            "total_bottles_sold",
        )
        found = part if found is None else found.unionByName(part)
    return found


def load_and_answer_questions(
    spark: SparkSession, lines_table: str, summary_table: str, *, location: str | None = None, k: int = 10, **source
) -> DataFrame:
    """Load the summary of the named sales table into another table and answer from that.

    An earlier load is replaced as a whole. ``source`` is passed to the reader, so tables of
    warehouse connectors work as those of the catalog do. The lines are read once.
    """
    lines = read_table(spark, lines_table, **source)
    return answers(load_table(lines, summary_table, location=location, mode="overwrite"), k)


def repaired_lines(lines: DataFrame, stores: DataFrame, catalog: DataFrame, groups: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Lines without repeated deliveries, described by the directory and the catalog.

    The store gives the store's name; the version of the item in force on the day, or the
    first one before that, gives its description, vendor, size and category, and missing
    prices. The category gives its name. What no table knows stays as it was delivered.
    Returns ``columns``, or all but the load time.
    """
    content = list(columns or (name for name in lines.columns if name != "loaded_at"))
    needed = list(dict.fromkeys([*content, *REPAIR_COLUMNS]))
    once = group_repeated(lines, needed).count().select(needed)

    def named(table: DataFrame, prefix: str) -> DataFrame:
        return table.select(*(F.col(name).alias(f"{prefix}_{name}") for name in table.columns))

    store = named(stores.select("store_number", "store_name"), "s")
    version = named(price_versions(catalog), "v")
    group = named(groups.select("category", "category_name"), "g")
    in_force = (
        (F.col("item_number") == F.col("v_item_number"))
        & (F.col("v_is_first") | (F.col("v_valid_from") <= F.col("sale_date")))
        & (F.col("v_valid_to").isNull() | (F.col("sale_date") < F.col("v_valid_to")))
    )

    def known(found: str, name: str, new: str) -> Column:
        kind = lines.schema[name].dataType
        return F.when(F.col(found).isNotNull(), F.col(new).cast(kind)).otherwise(F.col(name)).alias(name)

    joined = once.join(store, F.col("store_number") == F.col("s_store_number"), "left").join(version, in_force, "left")
    fixed = {name: F.col(name) for name in needed}
    fixed["store_name"] = known("s_store_number", "store_name", "s_store_name")
    for name in ("item_description", "vendor_number", "bottle_volume_ml", "category"):
        fixed[name] = known("v_item_number", name, f"v_{name}")
    for name in ("state_bottle_cost", "state_bottle_retail"):
        fixed[name] = F.coalesce(name, f"v_{name}").alias(name)
    described = joined.select(*fixed.values())
    labelled = described.join(group, F.col("category") == F.col("g_category"), "left")
    return labelled.withColumn("category_name", known("g_category", "category_name", "g_category_name")).select(content)


def repaired_summary_load(
    lines: DataFrame, stores: DataFrame, catalog: DataFrame, groups: DataFrame, summary_table: str, *, location: str | None = None
) -> DataFrame:
    """Load the summary of the repaired lines into a table, replacing an earlier load."""
    repaired = repaired_lines(lines, stores, catalog, groups, INPUT_COLUMNS)
    return load_table(repaired, summary_table, location=location, mode="overwrite")

"""The store and item summary: type, enrich, total and rank sale lines.

    lines --project--> 9 columns --cast--> typed --enrich--> unsigned lines with
    cost, margin and size label --group--> summary --sort / top-k--> report

The chain is lazy. Column pruning reaches the scan (only the nine input columns are
read), casts and derivations run as projections inside one whole-stage codegen span,
and the grouping is one partial-plus-final hash aggregate with a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskworks.functions.aggregates import money_total, quantity_sum
from caskworks.functions.measures import item_label, line_cost, line_margin, magnitude, magnitude_int
from caskworks.operators.aggregate import group_totals
from caskworks.operators.columns import cast_columns, project
from caskworks.operators.ordering import preview, sort_by, top_k
from caskworks.schema import CAST_TYPES, INPUT_COLUMNS, SUMMARY_KEYS
from caskworks.sources.csvfiles import read_csv
from caskworks.sources.tables import read_table, write_table

ENRICHED_COLUMNS = (*INPUT_COLUMNS, "cost_dollars", "revenue_dollars")


def typed_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine input columns in order, cast leniently; ``keep`` columns ride along."""
    return cast_columns(project(df, [*INPUT_COLUMNS, *keep]), CAST_TYPES)


def absolute_measures(df: DataFrame) -> DataFrame:
    """Drop the sign of amount and quantity, each on its own."""
    return df.withColumns(
        {"sale_dollars": magnitude("sale_dollars"), "bottles_sold": magnitude_int("bottles_sold")}
    )


def enrich_lines(typed: DataFrame) -> DataFrame:
    """Unsigned lines with rounded cost, margin and size-labelled item name.

    Steps follow their dependencies: unsigned measures and the label, then the cost
    from the unsigned quantity, then the margin from the rounded cost. Every row stays.
    """
    df = absolute_measures(typed).withColumn(
        "item_description", item_label("item_description", "bottle_volume_ml")
    )
    df = df.withColumn("cost_dollars", line_cost("state_bottle_cost", "bottles_sold"))
    return df.withColumn("revenue_dollars", line_margin("sale_dollars", "cost_dollars"))


def summary_measures() -> dict:
    """The four summary totals over enriched lines."""
    return {
        "total_sale_dollars": money_total("sale_dollars"),
        "total_bottles_sold": quantity_sum("bottles_sold"),
        "total_cost_dollars": money_total("cost_dollars"),
        "total_revenue_dollars": money_total("revenue_dollars"),
    }


def summarize(enriched: DataFrame) -> DataFrame:
    """Group enriched lines on the six summary keys; unordered."""
    return group_totals(enriched, SUMMARY_KEYS, summary_measures())


def sort_by_margin(summary: DataFrame) -> DataFrame:
    """Whole summary by total margin, highest first, NULL last, ties by the keys."""
    return sort_by(summary, "total_revenue_dollars", descending=True, ties=SUMMARY_KEYS)


def top_by_margin(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-margin summary rows; identical under any partitioning."""
    return top_k(summary, "total_revenue_dollars", k=k, descending=True, ties=SUMMARY_KEYS)


def store_item_summary(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Type, enrich and total sale lines per store and item.

    Fails naming the column, before any job runs, when an input column is missing.
    ``ordered=False`` skips the global sort for consumers that aggregate further or
    write the summary, saving a range exchange.
    """
    summary = summarize(enrich_lines(typed_lines(lines)))
    return sort_by_margin(summary) if ordered else summary


def preview_rows(lines: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` enriched lines, unsorted."""
    return preview(enrich_lines(typed_lines(lines)), n)


def table_report(spark: SparkSession, name: str, k: int = 20, **source) -> DataFrame:
    """Deployed job: read a warehouse table whole by name and return its top ``k`` rows.

    Errors from reading or summarising propagate with their cause.
    """
    return top_by_margin(store_item_summary(read_table(spark, name, **source), ordered=False), k)


def csv_report(spark: SparkSession, path: str, k: int = 20, **options) -> DataFrame:
    """Notebook job: read CSV exports as text and return the top ``k`` summary rows."""
    return top_by_margin(store_item_summary(read_csv(spark, path, **options), ordered=False), k)


def load_table(
    lines: DataFrame, name: str, *, location: str | None = None, mode: str = "error", **options
) -> DataFrame:
    """Write the full, unsorted summary to table ``name`` and return the table read back.

    The summary is written without the global sort; the default mode refuses an
    existing target, ``overwrite`` replaces it as a whole (see ``write_table``), so a
    rerun after a stopped run leaves exactly one clean copy.
    """
    return write_table(
        store_item_summary(lines, ordered=False), name, location=location, mode=mode, **options
    )


def csv_to_table_load(
    spark: SparkSession,
    path: str,
    lines_table: str,
    summary_table: str,
    *,
    location: str,
    mode: str = "error",
) -> DataFrame:
    """Load CSV exports into a typed lines table, then its summary into a second table.

    The summary is computed from the written lines table, so the CSV files are parsed
    once and the typed table is the single source of both outputs.
    """
    typed = typed_lines(read_csv(spark, path))
    stored = write_table(typed, lines_table, location=f"{location}/{lines_table}", mode=mode)
    summary = summarize(enrich_lines(stored))
    return write_table(summary, summary_table, location=f"{location}/{summary_table}", mode=mode)

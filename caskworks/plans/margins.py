"""Gross margin over time and by category group, from enriched lines.

Both reports use the line cost and margin of the summary pipeline (unsigned amounts,
rounded per line) and total them exactly, so their margins add up to the summary's.
Lines are reduced per category code before the category-group table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, to_cents
from caskworks.plans.summary import enrich_lines, typed_lines


def _margin_totals(prefix: str = "_") -> list:
    return [
        exact_sum("sale_dollars").alias(f"{prefix}sale"),
        exact_sum("cost_dollars").alias(f"{prefix}cost"),
        exact_sum("revenue_dollars").alias(f"{prefix}margin"),
    ]


def _rate(margin: str, sale: str):
    """Margin as a share of sales; NULL when sales are NULL or 0."""
    return F.when(F.col(sale) != 0, F.col(margin).cast("double") / F.col(sale).cast("double"))


def category_group_margin(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Sales, cost, gross margin and margin rate per category group and sale year.

    Lines whose category code is NULL or unknown form the NULL group.
    """
    enriched = enrich_lines(typed_lines(lines, keep=("category", "sale_date")))
    per_code = enriched.groupBy("category", F.year("sale_date").alias("sale_year")).agg(*_margin_totals())
    labelled = per_code.join(groups.select("category", "category_group"), "category", "left")
    per_group = labelled.groupBy("category_group", "sale_year").agg(
        F.sum("_sale").alias("_sale"), F.sum("_cost").alias("_cost"), F.sum("_margin").alias("_margin")
    )
    return per_group.select(
        "category_group",
        F.col("sale_year").cast("int").alias("sale_year"),
        to_cents("_sale").alias("total_sale_dollars"),
        to_cents("_cost").alias("total_cost_dollars"),
        to_cents("_margin").alias("total_revenue_dollars"),
        _rate("_margin", "_sale").alias("margin_rate"),
    )


def store_monthly_margin(lines: DataFrame) -> DataFrame:
    """Sales, gross margin and margin rate per store number and calendar month."""
    enriched = enrich_lines(typed_lines(lines, keep=("store_number", "sale_date")))
    monthly = enriched.groupBy("store_number", F.trunc("sale_date", "month").alias("month")).agg(*_margin_totals())
    return monthly.select(
        "store_number",
        "month",
        to_cents("_sale").alias("total_sale_dollars"),
        to_cents("_margin").alias("total_revenue_dollars"),
        _rate("_margin", "_sale").alias("margin_rate"),
    )

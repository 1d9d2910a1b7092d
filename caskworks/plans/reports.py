"""Analyst questions answered from the store and item summary.

Each report re-groups the unordered summary, so no global sort runs before it.
Money totals are re-summed exactly from the summary's cent values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum, money_total, quantity_sum, to_cents
from caskworks.operators.ordering import top_k


def _four_totals() -> list:
    return [
        money_total("total_sale_dollars").alias("total_sale_dollars"),
        quantity_sum("total_bottles_sold").alias("total_bottles_sold"),
        money_total("total_cost_dollars").alias("total_cost_dollars"),
        money_total("total_revenue_dollars").alias("total_revenue_dollars"),
    ]


def top_retailers(summary: DataFrame, k: int = 10, by: str = "total_sale_dollars") -> DataFrame:
    """Stores with the highest ``by`` total, with their four totals."""
    per_store = summary.groupBy("store_name").agg(*_four_totals())
    return top_k(per_store, by, k=k, descending=True, ties=("store_name",))


def popular_categories(summary: DataFrame, k: int = 10, by: str = "total_bottles_sold") -> DataFrame:
    """Categories with the most bottles sold, with their four totals."""
    per_category = summary.groupBy("category_name").agg(*_four_totals())
    return top_k(per_category, by, k=k, descending=True, ties=("category_name",))


def lowest_vendors(summary: DataFrame, k: int = 10) -> DataFrame:
    """Vendors contributing least to overall sales, with their share of the grand total.

    The grand total is a scalar subquery over the per-vendor sums: a one-value
    aggregate of partial sums, injected into the projection with no join.
    """
    per_vendor = summary.groupBy("vendor_number").agg(exact_sum("total_sale_dollars").alias("_sum"))
    grand = per_vendor.agg(F.sum("_sum")).scalar()
    shared = per_vendor.select(
        "vendor_number",
        to_cents("_sum").alias("total_sale_dollars"),
        F.when(grand != 0, F.col("_sum").cast("double") / grand.cast("double")).alias("sales_share"),
    )
    return top_k(shared, "total_sale_dollars", k=k, descending=False, ties=("vendor_number",))



def vendor_margin_share(summary: DataFrame) -> DataFrame:
    """Each vendor's sales, gross margin, margin rate and share of all gross margin.

    Complements the sales-based reports: a vendor can sell much and earn little. The
    grand margin is a scalar subquery over the per-vendor sums. Unordered.
    """
    per_vendor = summary.groupBy("vendor_number").agg(
        exact_sum("total_sale_dollars").alias("_sale"), exact_sum("total_revenue_dollars").alias("_margin")
    )
    grand = per_vendor.agg(F.sum("_margin")).scalar()
    return per_vendor.select(
        "vendor_number",
        to_cents("_sale").alias("total_sale_dollars"),
        to_cents("_margin").alias("total_revenue_dollars"),
        F.when(F.col("_sale") != 0, F.col("_margin").cast("double") / F.col("_sale").cast("double")).alias(
            "margin_rate"
        ),
        F.when(grand != 0, F.col("_margin").cast("double") / grand.cast("double")).alias("margin_share"),
    )

"""Runnable jobs: each reads the sales tables from a folder of Parquet files.

Every job takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet`` for the
tables it reads, and returns a lazy DataFrame. Jobs that write tables put them under
the session's shared ``spark.checkpoint.dir``, in a folder of their own per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caskworks.plans import reports, summary
from caskworks.sources.tables import read_named_tables, read_table, shared_work_dir, write_table

LINES = "invoice_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_tables(spark, folder, [LINES])[LINES]


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    frames = read_named_tables(spark, folder, names)
    return [frames[n] for n in names]


def _run_dir(spark: SparkSession, job: str) -> str:
    return shared_work_dir(spark, "caskworks", job, uuid.uuid4().hex)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.store_item_summary(_lines(spark, folder), ordered=False)


# Flagship and its steps -------------------------------------------------------------


def store_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every invoice line per store and item, in margin order."""
    return summary.store_item_summary(_lines(spark, folder))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice line table read whole by name."""
    read_named_tables(spark, folder, [LINES])
    return read_table(spark, LINES)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The nine input columns of each line."""
    from caskworks.operators.columns import project
    from caskworks.schema import INPUT_COLUMNS

    return project(_lines(spark, folder), INPUT_COLUMNS)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The nine input columns with their fixed types."""
    return summary.typed_lines(_lines(spark, folder))


def enrich_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines with unsigned measures, cost, margin and size label."""
    return summary.enrich_lines(summary.typed_lines(_lines(spark, folder)))


def absolute_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Line id with unsigned amount and quantity."""
    from caskworks.functions.casts import lenient_int
    from caskworks.functions.measures import magnitude, magnitude_int

    lines = _lines(spark, folder)
    qty_type = lines.schema["bottles_sold"].dataType
    return lines.select(
        "invoice_and_item_number",
        magnitude("sale_dollars").alias("sale_dollars"),
        magnitude_int(lenient_int("bottles_sold", qty_type)).alias("bottles_sold"),
    )


def line_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Line id with its rounded line cost."""
    typed = summary.typed_lines(_lines(spark, folder), keep=("invoice_and_item_number",))
    return summary.enrich_lines(typed).select("invoice_and_item_number", "cost_dollars")


def line_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Line id with its rounded gross margin."""
    typed = summary.typed_lines(_lines(spark, folder), keep=("invoice_and_item_number",))
    return summary.enrich_lines(typed).select("invoice_and_item_number", "revenue_dollars")


def item_label(spark: SparkSession, folder: str) -> DataFrame:
    """Line id with the size-labelled item name."""
    typed = summary.typed_lines(_lines(spark, folder), keep=("invoice_and_item_number",))
    return summary.enrich_lines(typed).select("invoice_and_item_number", "item_description")


def group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered summary of every invoice line."""
    return _summary(spark, folder)


def money_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Money totals of enriched lines per store name."""
    from caskworks.functions.aggregates import money_total

    enriched = summary.enrich_lines(summary.typed_lines(_lines(spark, folder)))
    return enriched.groupBy("store_name").agg(
        money_total("sale_dollars").alias("total_sale_dollars"),
        money_total("cost_dollars").alias("total_cost_dollars"),
        money_total("revenue_dollars").alias("total_revenue_dollars"),
    )


def quantity_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Unsigned bottles per category name."""
    from caskworks.functions.aggregates import quantity_sum as qsum

    enriched = summary.enrich_lines(summary.typed_lines(_lines(spark, folder)))
    return enriched.groupBy("category_name").agg(qsum("bottles_sold").alias("total_bottles_sold"))


def sort_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """The whole summary in margin order."""
    return summary.sort_by_margin(_summary(spark, folder))


def top_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-margin summary rows."""
    return summary.top_by_margin(_summary(spark, folder), 20)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 enriched lines."""
    return summary.preview_rows(_lines(spark, folder), 20)


def table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed job over the invoice line table read by name."""
    read_named_tables(spark, folder, [LINES])
    return summary.table_report(spark, LINES, k=20)


def load_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Write the summary to table ``name``, by default one of a new name, and read it back."""
    name = name or f"store_item_summary_{uuid.uuid4().hex[:12]}"
    return summary.load_table(_lines(spark, folder), name, location=_run_dir(spark, name))


def rerun_summary_load(spark: SparkSession, folder: str, name: str = "store_item_summary_reloaded") -> DataFrame:
    """Load the summary into table ``name`` again; whatever an earlier run left is replaced."""
    return summary.load_table(_lines(spark, folder), name, location=_run_dir(spark, name), mode="overwrite")


# Analyst questions -------------------------------------------------------------------


def top_retailers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stores with the highest sales."""
    return reports.top_retailers(_summary(spark, folder))


def popular_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten categories with the most bottles sold."""
    return reports.popular_categories(_summary(spark, folder))


def lowest_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten vendors contributing least to sales."""
    return reports.lowest_vendors(_summary(spark, folder))


def vendor_margin_share(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, gross margin and share of all margin per vendor."""
    return reports.vendor_margin_share(_summary(spark, folder))


# Data quality -------------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of each invoice line column."""
    from caskworks.plans.quality import column_profile as profile

    return profile(_lines(spark, folder))


def distinct_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated lines table, then report first load and copies per line id."""
    from caskworks.plans import quality

    name = f"distinct_lines_{uuid.uuid4().hex[:12]}"
    deduped = quality.first_arrivals(_lines(spark, folder))
    stored = write_table(deduped, name, location=_run_dir(spark, name))
    return quality.distinct_invoice_lines(stored)


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines into a clean and a quarantine table in one pass; return the verdicts."""
    from caskworks.plans import quality

    run = uuid.uuid4().hex[:12]
    stored = quality.split_lines(
        _lines(spark, folder), f"clean_lines_{run}", f"quarantined_lines_{run}", _run_dir(spark, "validated_lines")
    )
    return quality.validation_verdicts(stored)


def lines_missing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold on lines that the catalog does not know."""
    from caskworks.plans.quality import lines_missing_catalog as missing

    return missing(*_tables(spark, folder, LINES, "product_catalog"))


def lines_missing_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store numbers on lines without a directory entry."""
    from caskworks.plans.quality import lines_missing_store as missing

    return missing(*_tables(spark, folder, LINES, "store_directory"))


def store_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each store's name on its lines."""
    from caskworks.plans.quality import store_name_variants as variants

    return variants(_lines(spark, folder))


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names each category code carries."""
    from caskworks.plans.quality import category_name_variants as variants

    return variants(_lines(spark, folder))


def summary_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows that change when repeated deliveries are dropped."""
    from caskworks.plans.quality import summary_diff as diff

    return diff(_lines(spark, folder))


def unit_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount differs from unit price times quantity."""
    from caskworks.plans.quality import unit_price_mismatch as mismatch

    return mismatch(_lines(spark, folder))


def below_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold below cost."""
    from caskworks.plans.quality import below_cost_lines as below

    return below(_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines and longest delay per load date."""
    from caskworks.plans.quality import late_arrivals as late

    return late(_lines(spark, folder))


def price_versions_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit cost and price pairs per item."""
    from caskworks.plans.quality import price_versions_per_item as versions

    return versions(_lines(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Classify export records; malformed records' lines go to a quarantine folder."""
    from caskworks.sources.csvrecords import csv_quarantine as quarantine

    lines = read_named_tables(spark, folder, ["extract_files"])["extract_files"]
    return quarantine(lines, _run_dir(spark, "csv_quarantine"))


# Reporting, rankings and approximate analytics -------------------------------------


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, signed sales and bottles per invoice."""
    from caskworks.plans import sales

    return sales.invoice_totals(_lines(spark, folder))


def liters_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Litres and gallons per county and year."""
    from caskworks.plans import sales

    return sales.liters_by_county(_lines(spark, folder))


def returns_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines, bottles and dollars per store."""
    from caskworks.plans import sales

    return sales.returns_by_store(_lines(spark, folder))


def canonical_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store under its directory name."""
    from caskworks.plans import sales

    return sales.canonical_store_summary(*_tables(spark, folder, LINES, "store_directory"))


def county_sales_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per cleaned county name."""
    from caskworks.plans import sales

    return sales.county_sales_normalized(_lines(spark, folder))


def store_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale, active days and lines per store."""
    from caskworks.plans import sales

    return sales.store_activity_span(_lines(spark, folder))


def dormant_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Active stores idle for the last 90 days of data."""
    from caskworks.plans import sales

    return sales.dormant_stores(*_tables(spark, folder, LINES, "store_directory"))


def bottle_size_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per bottle size and its share."""
    from caskworks.plans import sales

    return sales.bottle_size_mix(_lines(spark, folder))


def basket_size_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, lines per invoice and invoice amount per store."""
    from caskworks.plans import sales

    return sales.basket_size_by_store(_lines(spark, folder))


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, bottles and litres per store and day."""
    from caskworks.plans import sales

    return sales.daily_store_sales(_lines(spark, folder))


def monthly_store_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store sales with month-over-month growth."""
    from caskworks.plans import sales

    return sales.monthly_store_trend(_lines(spark, folder))


def weekly_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales against the same ISO week a year earlier."""
    from caskworks.plans import sales

    return sales.weekly_sales_yoy(_lines(spark, folder))


def cumulative_sales_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date sales per store and day."""
    from caskworks.plans import sales

    return sales.cumulative_sales_ytd(_lines(spark, folder))


def rollup_county_city_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sales subtotals by county, city and store."""
    from caskworks.plans import sales

    return sales.rollup_county_city_store(_lines(spark, folder))


def pivot_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per category group, pivoted."""
    from caskworks.plans import sales

    return sales.pivot_category_by_year(*_tables(spark, folder, LINES, "category_groups"))


def category_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Category group shares of county sales."""
    from caskworks.plans import sales

    return sales.category_share_by_county(*_tables(spark, folder, LINES, "category_groups"))


def vendor_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor shares of category sales."""
    from caskworks.plans import sales

    return sales.vendor_share_by_category(_lines(spark, folder))


def vendor_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten vendors of each year."""
    from caskworks.plans import sales

    return sales.vendor_rank_by_year(_lines(spark, folder))


def markup_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Price-to-cost ratios per category name."""
    from caskworks.plans import sales

    return sales.markup_by_category(_lines(spark, folder))


def sales_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store days far above the store's previous 28 days."""
    from caskworks.plans import sales

    return sales.sales_spike_days(_lines(spark, folder))


def top_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Five best-selling items of each store."""
    from caskworks.plans import rankings

    return rankings.top_items_per_store(_lines(spark, folder))


def pareto_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items making up the first 80 percent of sales."""
    from caskworks.plans import rankings

    return rankings.pareto_items(_lines(spark, folder))


def abc_item_classes(spark: SparkSession, folder: str) -> DataFrame:
    """A, B or C class of every item."""
    from caskworks.plans import rankings

    return rankings.abc_item_classes(_lines(spark, folder))


def store_sales_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales quartile of every store."""
    from caskworks.plans import rankings

    return rankings.store_sales_ntile(_lines(spark, folder))


def approx_distinct_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items per store."""
    from caskworks.plans import approx

    return approx.approx_distinct_items_per_store(_lines(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per category code."""
    from caskworks.plans import approx

    return approx.approx_amount_quantiles(_lines(spark, folder))


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items on at least one percent of lines."""
    from caskworks.plans import approx

    return approx.approx_top_items(_lines(spark, folder))


def approx_median_invoice_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median invoice amount per store."""
    from caskworks.plans import approx

    return approx.approx_median_invoice_by_store(_lines(spark, folder))


def stratified_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One percent of each store's lines."""
    from caskworks.plans import approx

    stored = _lines(spark, folder).select("*", "_metadata.file_name", "_metadata.row_index")
    return approx.stratified_line_sample(stored, place=("file_name", "row_index"))


def catalog_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog version of each item in force on 2024-12-31."""
    from caskworks.plans import catalog

    return catalog.catalog_current_version(*_tables(spark, folder, "product_catalog"), as_of="2024-12-31")


def price_asof_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Lines matched to the catalog version in force on their sale date."""
    from caskworks.plans import catalog

    return catalog.price_asof_catalog(*_tables(spark, folder, LINES, "product_catalog"))


def item_pair_support(spark: SparkSession, folder: str) -> DataFrame:
    """Item pairs on at least 20 invoices, with support, confidence and lift."""
    from caskworks.plans import basket

    return basket.item_pair_support(_lines(spark, folder), min_invoices=20)


def price_demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Log-log price elasticity per category group."""
    from caskworks.plans import demand

    return demand.price_demand_regression(*_tables(spark, folder, LINES, "category_groups"))


def write_partitioned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines written by sale year and month; rows per written month."""
    from caskworks.plans import layout

    return layout.write_partitioned_lines(_lines(spark, folder), _run_dir(spark, "partitioned_lines"))


# Models ------------------------------------------------------------------------------------


def store_closure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of closure for test-set stores; the test AUC is logged."""
    import logging

    from caskworks.plans import models

    scored, auc = models.store_closure_classifier(*_tables(spark, folder, LINES, "store_directory"))
    logging.getLogger("caskworks").info("store closure classifier test AUC: %s", auc)
    return scored


def store_kmeans_by_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """K-means cluster of every store by category-group sales shares."""
    from caskworks.plans import models

    return models.store_kmeans_by_category_mix(*_tables(spark, folder, LINES, "category_groups"))


def store_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Three most similar stores of each store by sales mix."""
    from caskworks.plans import models

    return models.store_similarity(*_tables(spark, folder, LINES, "category_groups"))


def weekly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Eight weeks of projected sales per store."""
    from caskworks.plans import models

    return models.weekly_sales_forecast(_lines(spark, folder))


def item_store_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unstocked items suggested to each store."""
    from caskworks.plans import models

    return models.item_store_recommendations(_lines(spark, folder))


# Margins --------------------------------------------------------------------------------------


def category_group_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per category group and year."""
    from caskworks.plans import margins

    return margins.category_group_margin(*_tables(spark, folder, LINES, "category_groups"))


def store_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per store and month."""
    from caskworks.plans import margins

    return margins.store_monthly_margin(_lines(spark, folder))


# Changes over time and between places ---------------------------------------------------------


def store_closure_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of the three nearest stores before and after each closure."""
    from caskworks.plans import closures

    return closures.store_closure_effect(*_tables(spark, folder, "store_directory", LINES))


def store_similarity_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """Three stores with the most similar sales per item, for each store."""
    from caskworks.plans import similarity

    return similarity.store_similarity_by_items(_lines(spark, folder))


def store_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Names that each store traded under, with their periods."""
    from caskworks.plans import history

    return history.store_name_history(_lines(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How much each month's sales changed after its close."""
    from caskworks.plans import history

    return history.month_close_restatement(_lines(spark, folder))


def sales_by_licence_class(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per licence class held on the day of the sale."""
    from caskworks.plans import channels

    return channels.sales_by_licence_class(*_tables(spark, folder, LINES, "store_licences"))


def county_sales_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales and litres per inhabitant of each county."""
    from caskworks.plans import channels

    return channels.county_sales_per_capita(*_tables(spark, folder, LINES, "county_population"))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Bottles sold before and after each catalog price change."""
    from caskworks.plans import changes

    return changes.price_change_impact(*_tables(spark, folder, "product_catalog", LINES))


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, price and range effects behind each category group's change in sales."""
    from caskworks.plans import changes

    return changes.sales_change_drivers(*_tables(spark, folder, LINES, "product_catalog", "category_groups"))


def backfill_lines_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that only the CSV export has, added to a copy of the warehouse's lines."""
    from caskworks.plans import backfill

    run = uuid.uuid4().hex[:12]
    export, lines = _tables(spark, folder, "extract_files", LINES)
    names = f"backfilled_lines_{run}", f"backfill_rejects_{run}"
    return backfill.backfill_lines(export, lines, *names, location=_run_dir(spark, "backfill"))


def chain_same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales growth of each chain, in total and for the same stores."""
    from caskworks.plans import assortment

    return assortment.chain_same_store_growth(*_tables(spark, folder, LINES, "store_directory"))


def item_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How widely each item is carried per quarter."""
    from caskworks.plans import assortment

    return assortment.item_distribution(*_tables(spark, folder, LINES, "product_catalog"))


def return_credit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Credit given for returned bottles next to what they had cost."""
    from caskworks.plans import assortment

    return assortment.return_credit_check(_lines(spark, folder))


# Whole jobs -----------------------------------------------------------------------------------


def load_and_answer_questions(spark: SparkSession, folder: str, name: str = "summary_for_questions") -> DataFrame:
    """Load the summary into table ``name`` and answer the three analyst questions from it."""
    from caskworks.plans import whole_jobs

    read_named_tables(spark, folder, [LINES])
    return whole_jobs.load_and_answer_questions(spark, LINES, name, location=_run_dir(spark, name))


def repaired_summary_load(spark: SparkSession, folder: str, name: str = "repaired_summary") -> DataFrame:
    """Load the summary of repaired lines into table ``name``."""
    from caskworks.plans import whole_jobs

    tables = _tables(spark, folder, LINES, "store_directory", "product_catalog", "category_groups")
    return whole_jobs.repaired_summary_load(*tables, name, location=_run_dir(spark, name))

"""Column names, types and keys shared by the sales pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine input columns of a sale line, in projection order.
INPUT_COLUMNS = (
    "store_name",
    "category_name",
    "item_description",
    "bottle_volume_ml",
    "vendor_number",
    "state_bottle_cost",
    "state_bottle_retail",
    "sale_dollars",
    "bottles_sold",
)

# Target type of each input column that is cast; string columns stay as they are.
CAST_TYPES = {
    "bottle_volume_ml": "int",
    "vendor_number": "int",
    "state_bottle_cost": "double",
    "state_bottle_retail": "double",
    "sale_dollars": "double",
    "bottles_sold": "int",
}

# Keys of the store and item summary, in output order.
SUMMARY_KEYS = (
    "store_name",
    "item_description",
    "vendor_number",
    "state_bottle_cost",
    "state_bottle_retail",
    "category_name",
)

SUMMARY_MEASURES = (
    "total_sale_dollars",
    "total_bottles_sold",
    "total_cost_dollars",
    "total_revenue_dollars",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("vendor_number", T.IntegerType()),
        T.StructField("state_bottle_cost", T.DoubleType()),
        T.StructField("state_bottle_retail", T.DoubleType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("total_sale_dollars", T.DoubleType()),
        T.StructField("total_bottles_sold", T.LongType()),
        T.StructField("total_cost_dollars", T.DoubleType()),
        T.StructField("total_revenue_dollars", T.DoubleType()),
    ]
)

# Columns of the warehouse invoice line table, in table order.
INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_and_item_number", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_number", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("county_number", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("vendor_number", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("item_number", T.LongType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("pack", T.LongType()),
        T.StructField("bottle_volume_ml", T.LongType()),
        T.StructField("state_bottle_cost", T.DoubleType()),
        T.StructField("state_bottle_retail", T.DoubleType()),
        T.StructField("bottles_sold", T.LongType()),
        T.StructField("sale_dollars", T.DoubleType()),
        T.StructField("volume_sold_liters", T.DoubleType()),
        T.StructField("volume_sold_gallons", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Header of the CSV export: the invoice line columns without loaded_at, with
# `date` in place of sale_date.
CSV_EXPORT_COLUMNS = tuple(
    "date" if f.name == "sale_date" else f.name
    for f in INVOICE_LINE_SCHEMA.fields
    if f.name != "loaded_at"
)

# An invoice number is `INV-` and ten digits: the first 14 characters of a line id.
INVOICE_NUMBER_LENGTH = 14

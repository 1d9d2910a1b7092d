"""Storage layout: typed, enriched lines written by sale year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.plans.summary import enrich_lines, typed_lines


def write_partitioned_lines(lines: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write enriched lines under ``path/sale_year=Y/sale_month=M`` and count each partition.

    Dynamic partition overwrite replaces only the months present in the input, so a
    late batch for one month leaves the others untouched. Rows are range-partitioned
    on (year, month, line id) before writing: each task covers a contiguous slice of
    one or a few months, so a month gets few files, and a month holding a large share
    of all lines is split over several tasks instead of landing in one. Files are
    capped at ``max_records_per_file`` rows.
    """
    enriched = enrich_lines(typed_lines(lines, keep=("invoice_and_item_number", "sale_date"))).withColumns(
        {"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")}
    )
    (
        enriched.repartitionByRange("sale_year", "sale_month", "invoice_and_item_number")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("sale_year", "sale_month")
        .parquet(path)
    )
    written = lines.sparkSession.read.schema(enriched.schema).parquet(path)
    return written.groupBy(
        F.col("sale_year").cast("int").alias("sale_year"), F.col("sale_month").cast("int").alias("sale_month")
    ).agg(F.count(F.lit(1)).alias("line_count"))

"""Add sale lines from CSV exports to the warehouse's lines.

Records are cut from the raw export lines, their fields read by the names in each file's
header, cleaned and typed. Records that cannot be read are kept with their text and the
reason; the rest is added once, however often the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskworks.sources.csvrecords import line_states
from caskworks.sources.tables import write_table

#: Columns to fill, with their types and the export's name where it differs.
COLUMNS = {
    "invoice_and_item_number": "string",
    "sale_date": "date",
    "store_number": "bigint",
    "store_name": "string",
    "category_name": "string",
    "vendor_number": "bigint",
    "item_number": "bigint",
    "item_description": "string",
    "bottle_volume_ml": "bigint",
    "state_bottle_cost": "double",
    "state_bottle_retail": "double",
    "bottles_sold": "bigint",
    "sale_dollars": "double",
}
EXPORT_NAMES = {"sale_date": "date"}
REQUIRED = ("invoice_and_item_number", "sale_date", "store_number", "item_number")

#: A field with the comma before it: quoted, with doubled quotes inside, or plain.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
PADDING = r"(?U)^\s+|\s+$"
DATES = {r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd", r"^\d{2}/\d{2}/\d{4}$": "MM/dd/yyyy"}


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record, without quotes around them."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(0))
    plain = F.transform(fields, lambda field: F.substr(field, F.lit(2)))
    return F.transform(plain, lambda x: F.when(x.rlike(r'(?s)^".*"$'), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def export_records(lines: DataFrame) -> DataFrame:
    """Records of export files: file_name, first_line, record (its text), fields and header."""
    states = line_states(lines).where("first_line IS NOT NULL")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))
    records = states.groupBy("file_name", "first_line").agg(parts.alias("parts"))
    records = records.select("file_name", "first_line", F.array_join("parts.line_text", "\n").alias("record"))
    records = records.withColumn("fields", csv_fields(F.col("record")))
    headers = records.where("first_line = 1").select("file_name", F.col("fields").alias("header"))
    return records.where("first_line <> 1").join(headers, "file_name", "left")


def _typed(text: Column, kind: str) -> Column:
    """A cleaned text as a date or number; NULL for anything else."""
    if kind == "string":
        return text
    if kind == "date":
        return F.coalesce(*(F.when(text.rlike(shape), F.try_to_date(text, form)) for shape, form in DATES.items()))
    digits = F.regexp_replace(F.regexp_replace(text, r"[$,]", ""), PADDING, "")
    if kind == "bigint":
        return F.when(digits.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(digits, ".", 1)).try_cast(kind)
    return F.when(digits.rlike(r"^[+-]?\d+(\.\d*)?$"), digits).try_cast(kind)


def read_lines(records: DataFrame) -> DataFrame:
    """Type the records' fields; ``reason`` tells why a record is rejected, NULL if it is not."""
    texts = {}
    for name in COLUMNS:
        place = F.array_position("header", EXPORT_NAMES.get(name, name)).cast("int")
        field = F.regexp_replace(F.get("fields", place - 1), PADDING, "")
        texts[name] = F.when(~field.isin("", "n/a"), field)
    shaped = records.select("file_name", "first_line", "record", "fields", "header", F.struct(*(t.alias(n) for n, t in texts.items())).alias("text"))
    typed = shaped.select("*", *(_typed(F.col("text")[name], kind).alias(name) for name, kind in COLUMNS.items()))
    fits = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
    reason = F.when(~fits, F.lit("number of fields differs from the header"))
    for name in COLUMNS:
        reason = reason.when(F.col("text")[name].isNotNull() & F.col(name).isNull(), F.lit(f"{name} cannot be read"))
    for name in REQUIRED:
        reason = reason.when(F.col(name).isNull(), F.lit(f"{name} is missing"))
    return typed.select("file_name", "first_line", "record", reason.alias("reason"), *COLUMNS)


def backfill_lines(export: DataFrame, lines: DataFrame, lines_table: str, rejects_table: str, *, location: str, mode: str = "error") -> DataFrame:
    """Write the lines with those that only the export has to one table, rejects to another.

    ``export`` has one row per physical line of the export files. A record is new if its line
    id is not among ``lines``; of several with one id the first by file and line is added.
    Added rows have the load time of this run and NULL in columns that are not read. Returns
    the added lines. With the written table as ``lines``, the job adds nothing.
    """
    spark = export.sparkSession
    read_lines(export_records(export)).write.parquet(f"{location}/records")
    records = spark.read.parquet(f"{location}/records")
    rejects = records.where("reason IS NOT NULL").select("file_name", "first_line", "record", "reason")
    write_table(rejects, rejects_table, location=f"{location}/{rejects_table}", mode=mode)

    key = "invoice_and_item_number"
    rest = [name for name in COLUMNS if name != key]
    new = records.where("reason IS NULL").join(lines.select(key), key, "left_anti")
    first = new.groupBy(key).agg(F.min(F.struct("file_name", "first_line", *rest)).alias("line"))
    first.select(key, *(f"line.{name}" for name in rest)).write.parquet(f"{location}/added")
    added = spark.read.parquet(f"{location}/added")
    kinds = {field.name: field.dataType for field in lines.schema}
    rows = added.select(*(F.col(name).cast(kinds[name]) for name in COLUMNS), F.current_timestamp().alias("loaded_at"))
    whole = lines.unionByName(rows, allowMissingColumns=True)
    write_table(whole.select(lines.columns), lines_table, location=f"{location}/{lines_table}", mode=mode)
    return added

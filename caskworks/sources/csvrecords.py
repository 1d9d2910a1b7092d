"""Split raw CSV text lines into records without collecting a file in one place.

Input is one row per physical line: ``(file_name, line_no, line_text)``. A quoted field
may hold line breaks, so a record can span lines. A quote opens a field only at the
field's start; elsewhere (``5" bottle``) it is ordinary text, as for the CSV reader.

Whether a line starts inside a quoted field depends on all lines before it. Each line is
therefore read both ways, which tells how it ends for either start. A line either ends the
same way whatever its start, keeps the state or swaps it, so the state at any line follows
from the last line of the first kind and the number of swaps since. Both are running
values along the file. A plain window would put a whole file into one task, so they are
built in two levels: lines are cut into chunks of consecutive line numbers, chunk values
are combined along the file (a window over few rows per file), and each line adds its
value inside its chunk. The same scheme carries the start line of the open record.

Field counts need no record text either: a line contributes the commas that lie outside
quotes, and a record's field count is one more than the sum over its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk in the two-level running sums; bounds the rows of one window task.
CHUNK_LINES = 1 << 16


# A quoted field with the separator before it. A field still open at the line's end is told
# apart by the second group, its opening quote.
QUOTED_FIELD = r'(^|,)(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(")[^"]*+(?:""[^"]*+)*+\z)'
OPEN_AT_END = r'(?:^|,)"\z'


def _unquoted(text: Column, starts_inside: Column | bool) -> Column:
    """A line without its quoted fields; one left open at the end leaves its opening quote."""
    inside = starts_inside if isinstance(starts_inside, Column) else F.lit(starts_inside)
    whole = F.concat(F.when(inside, '"').otherwise(""), F.coalesce(text, F.lit("")))
    return F.regexp_replace(whole, QUOTED_FIELD, "$1$2")


def _running(lines: DataFrame, value: str, keys: list[str], order: str, how: str, out: str) -> DataFrame:
    """Exclusive running sum (or max) of ``value`` along ``order`` within ``keys``, two-level."""
    agg = F.sum if how == "sum" else F.max
    chunked = lines.withColumn("_chunk", F.floor(F.col(order) / CHUNK_LINES))
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(agg(value).alias("_chunk_value"))
    along_file = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(*keys, "_chunk", agg("_chunk_value").over(along_file).alias("_offset"))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", agg(value).over(in_chunk))
    joined = local.join(offsets, [*keys, "_chunk"], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_chunk", "_local", "_offset")


def line_states(lines: DataFrame) -> DataFrame:
    """Per line: whether it starts inside a quoted field, and the start line of its record."""
    text = F.col("line_text")
    outside, inside = (_unquoted(text, start).rlike(OPEN_AT_END).cast("int") for start in (False, True))
    df = lines.select("file_name", "line_no", "line_text", outside.alias("_outside"), inside.alias("_inside"))
    df = df.withColumn("_swaps", (F.col("_outside") > F.col("_inside")).cast("int"))
    df = _running(df, "_swaps", ["file_name"], "line_no", "sum", "_swapped")
    # The lowest bit is the state that this line would need at the file's start to end as it does.
    origin = (F.col("_outside") + F.col("_swapped")) % 2
    df = df.withColumn("_fixed", F.when(F.col("_outside") == F.col("_inside"), F.col("line_no") * 2 + origin))
    df = _running(df, "_fixed", ["file_name"], "line_no", "max", "_last_fixed")
    state = (F.coalesce(F.col("_last_fixed"), F.lit(0)) + F.col("_swapped")) % 2
    df = df.withColumn("starts_inside", state.cast("int"))
    df = df.drop("_outside", "_inside", "_swaps", "_swapped", "_fixed", "_last_fixed")
    starts_record = (F.col("starts_inside") == 0) & (F.col("line_text") != "")
    df = df.withColumn("_start", F.when(starts_record, F.col("line_no")))
    df = _running(df, "_start", ["file_name"], "line_no", "max", "_open_start")
    record_start = F.coalesce(F.col("_start"), F.when(F.col("starts_inside") == 1, F.col("_open_start")))
    return df.withColumn("first_line", record_start).drop("_start", "_open_start")


def split_records(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """One row per CSV record after the header: file, first line, field count, malformed flag.

    A record is malformed when its field count differs from its file's header.
    Empty lines outside quotes hold no record.
    """
    states = line_states(lines).where(F.col("first_line").isNotNull())
    states = states.withColumn("_commas", F.regexp_count(_unquoted(F.col("line_text"), F.col("starts_inside") == 1), F.lit(",")))
    records = states.groupBy("file_name", "first_line").agg(
        (F.sum("_commas") + 1).cast("int").alias("field_count")
    )
    headers = records.where(F.col("first_line") == header_line).select(
        "file_name", F.col("field_count").alias("_header_fields")
    )
    body = records.where(F.col("first_line") != header_line).join(headers, "file_name", "left")
    return body.select(
        "file_name",
        F.col("first_line").cast("bigint").alias("first_line"),
        "field_count",
        (F.col("field_count") != F.coalesce(F.col("_header_fields"), F.lit(-1))).alias("is_malformed"),
    )


def quarantine_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Raw lines of malformed records, one row per physical line, for review."""
    bad = records.where("is_malformed").select("file_name", "first_line")
    return line_states(lines).join(bad, ["file_name", "first_line"], "left_semi").select(
        "file_name", "first_line", "line_no", "line_text"
    )


def csv_quarantine(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Classify records; when ``quarantine_path`` is given, write malformed records' lines there."""
    records = split_records(lines)
    if quarantine_path is not None:
        quarantine_lines(lines, records).write.mode("errorifexists").parquet(quarantine_path)
    return records

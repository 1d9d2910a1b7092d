"""Jobs that write: quarantine folders, partitioned lines and validated splits."""

import uuid

from pyspark.sql import functions as F

from caskworks.plans import quality
from caskworks.plans.layout import write_partitioned_lines
from caskworks.sources.csvrecords import csv_quarantine
from tests import golden


def _path(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex}"


def test_quarantine_keeps_raw_lines_of_malformed_records(spark):
    # Made-up export lines: one short record and one long record spanning two lines.
    lines = ["a,b,c", "1,2,3", "4,5", '6,"x', 'y",7,8', "9,10,11"]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line_text string")
    target = _path(spark, "quarantine")
    records = csv_quarantine(df, target).orderBy("first_line").collect()
    assert [(r.first_line, r.field_count, r.is_malformed) for r in records] == [
        (2, 3, False), (3, 2, True), (4, 4, True), (6, 3, False)
    ]
    kept = spark.read.parquet(target).orderBy("line_no").collect()
    assert [(r.first_line, r.line_no, r.line_text) for r in kept] == [
        (3, 3, "4,5"), (4, 4, '6,"x'), (4, 5, 'y",7,8')
    ]


def test_partitioned_write_overwrites_only_present_months(spark, small):
    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    target = _path(spark, "partitioned")
    first = {(r.sale_year, r.sale_month): r.line_count for r in write_partitioned_lines(lines, target).collect()}
    assert sum(first.values()) == lines.count()
    january = lines.where((F.year("sale_date") == 2022) & (F.month("sale_date") == 1))
    again = {(r.sale_year, r.sale_month): r.line_count for r in write_partitioned_lines(january.limit(5), target).collect()}
    expected = dict(first)
    expected[(2022, 1)] = 5
    assert again == expected


def test_validation_splits_every_row(spark):
    checked = quality.validate_lines(golden.frame(spark).withColumns(
        {"invoice_and_item_number": F.monotonically_increasing_id().cast("string"), "loaded_at": F.current_timestamp()}
    ))
    rows = {r.note: (r.is_valid, r.bad_columns) for r in checked.collect()}
    assert rows["plain line"] == (True, [])
    assert rows["no volume"] == (False, ["bottle_volume_ml"])
    assert rows["truncation and half cent"] == (False, ["category_name", "vendor_number"])
    assert rows["junk amount"] == (False, ["sale_dollars"])
    assert rows["NULL total sorts last"] == (False, ["state_bottle_cost"])
    assert rows["no name"] == (False, ["item_description"])
    assert len(rows) == 12 and sum(1 for v, _ in rows.values() if v) == 7


def test_first_arrivals_keep_the_earliest_full_row(spark):
    import datetime as dt

    from caskworks.schema import INVOICE_LINE_SCHEMA

    names = [f.name for f in INVOICE_LINE_SCHEMA.fields]

    def row(line_id, amount, loaded_hour):
        # Made-up line: an exact copy and a later re-send with a changed amount.
        values = dict.fromkeys(names)
        values.update(invoice_and_item_number=line_id, sale_date=dt.date(2024, 3, 1), store_number=1,
                      item_number=7, sale_dollars=amount, loaded_at=dt.datetime(2024, 3, 2, loaded_hour))
        return tuple(values[n] for n in names)

    rows = [row("INV-000000000101", 10.0, 9), row("INV-000000000101", 10.0, 9), row("INV-000000000101", 12.0, 15),
            row("INV-000000000102", 4.0, 11)]
    deduped = quality.first_arrivals(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA))
    got = {r.invoice_and_item_number: (r.sale_dollars, r.loaded_at.hour, r.copies) for r in deduped.collect()}
    assert got == {"INV-000000000101": (10.0, 9, 3), "INV-000000000102": (4.0, 11, 1)}
    assert deduped.columns == names + ["copies"]


def test_csv_to_table_load_writes_lines_and_summary(spark):
    from caskworks.plans.summary import csv_to_table_load, store_item_summary

    folder = _path(spark, "export")
    text = golden.LINES_CSV.strip().split("\n")
    spark.createDataFrame([(t,) for t in text], "line_text string").coalesce(1).write.text(folder)
    run = uuid.uuid4().hex[:8]
    summary = csv_to_table_load(spark, folder, f"lines_{run}", f"summary_{run}", location=_path(spark, "tables"))
    assert spark.read.table(f"lines_{run}").count() == len(text) - 1
    key = lambda t: tuple((x is None, str(x)) for x in t)
    want = sorted((tuple(r) for r in store_item_summary(golden.frame(spark), ordered=False).collect()), key=key)
    assert sorted((tuple(r) for r in summary.collect()), key=key) == want


def test_lines_are_split_into_a_clean_and_a_quarantine_table(spark):
    lines = golden.frame(spark).withColumns({"invoice_and_item_number": F.lit("INV-1"), "loaded_at": F.current_timestamp()})
    for rows, valid, bad in ((lines, 7, 5), (lines.where("note = 'plain line'"), 1, 0), (lines.limit(0), 0, 0)):
        run = uuid.uuid4().hex
        stored = quality.split_lines(rows, f"clean_{run}", f"bad_{run}", _path(spark, "split"))
        assert (spark.read.table(f"clean_{run}").count(), spark.read.table(f"bad_{run}").count()) == (valid, bad)
        assert stored.where("is_valid").count() == valid and stored.count() == valid + bad


def test_partitioned_write_of_no_lines_has_no_partitions(spark, small):
    lines = spark.read.parquet(f"{small}/invoice_lines.parquet").limit(0)
    assert write_partitioned_lines(lines, _path(spark, "partitioned")).collect() == []

"""Repeated deliveries are found without moving whole lines, and whole lines are not sorted twice."""

import datetime as dt
import uuid

import pytest

from caskworks.operators.repeated import group_repeated
from caskworks.plans import history, quality, whole_jobs
from caskworks.schema import INVOICE_LINE_SCHEMA


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_rows_differ_in_columns_that_are_not_kept(spark):
    rows = [(1, "a", None, 1), (1, "a", None, 2), (1, None, "a", 1), (1, "a", "", 1), (None, "a", None, 1), (1, "a", None, 2)]
    df = spark.createDataFrame(rows, "k int, x string, y string, loaded_at int")
    assert sorted((r.k or 0, r["count"]) for r in group_repeated(df, ["k"]).count().collect()) == [(0, 1), (1, 1), (1, 1), (1, 3)]


def repaired(lines):
    spark = lines.sparkSession
    stores = spark.createDataFrame([], "store_number bigint, store_name string")
    catalog = "item_number bigint, valid_from date, item_description string, category bigint, vendor_number bigint, bottle_volume_ml bigint, state_bottle_cost double, state_bottle_retail double"
    groups = spark.createDataFrame([], "category bigint, category_name string")
    return whole_jobs.repaired_lines(lines, stores, spark.createDataFrame([], catalog), groups, ["sale_dollars"])


@pytest.mark.parametrize("job", [quality.summary_diff, history.month_close_restatement, repaired])
def test_addresses_are_not_grouped(spark, capsys, job):
    # A made-up line.
    row = [None] * len(INVOICE_LINE_SCHEMA)
    row[0], row[1], row[-1] = "INV-1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    lines = spark.createDataFrame([tuple(row)], INVOICE_LINE_SCHEMA)
    grouped = [line for line in plan(job(lines), capsys).splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("address#" in line.split("functions=")[0] for line in grouped)


def test_lines_are_sorted_only_once_they_are_together(spark, capsys):
    text = plan(quality.first_arrivals(spark.createDataFrame([], INVOICE_LINE_SCHEMA)), capsys)
    assert text.count("Exchange") == 1 and "Sort" not in text.split("Exchange")[1]


def test_both_tables_are_written_when_no_line_is_bad(spark):
    run = uuid.uuid4().hex[:10]
    location = f"{spark.conf.get('spark.checkpoint.dir')}/split-{run}"
    lines = spark.createDataFrame([], INVOICE_LINE_SCHEMA)
    assert quality.split_lines(lines, f"good_{run}", f"rejected_{run}", location).count() == 0
    for folder in ("is_valid=true", "is_valid=false"):
        assert spark.read.parquet(f"{location}/{folder}").columns == [*lines.columns, "bad_columns"]

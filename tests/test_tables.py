import json
import os
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from caskworks.plans.summary import load_table
from caskworks.sources.tables import TableExistsError, read_table, write_table
from tests import golden


def _where(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tables/{name}"


def test_write_modes(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    back = write_table(df, name, location=_where(spark, name))
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, None)]
    with pytest.raises(TableExistsError):
        write_table(df.limit(1), name, location=_where(spark, name))
    assert read_table(spark, name).count() == 2
    write_table(df.limit(1), name, location=_where(spark, name), mode="overwrite")
    assert read_table(spark, name).count() == 1


def test_load_table_round_trip_and_rerun(spark):
    name = f"s_{uuid.uuid4().hex[:10]}"
    lines = golden.frame(spark)
    key = lambda t: tuple((x is None, str(x)) for x in t)
    first = sorted((tuple(r) for r in load_table(lines, name, location=_where(spark, name)).collect()), key=key)
    assert first == sorted(golden.SUMMARY, key=key)
    again = load_table(lines, name, location=_where(spark, name), mode="overwrite")
    assert sorted((tuple(r) for r in again.collect()), key=key) == first


def test_empty_summary_table_keeps_schema(spark):
    from caskworks.schema import SUMMARY_SCHEMA

    name = f"e_{uuid.uuid4().hex[:10]}"
    out = load_table(golden.frame(spark).limit(0), name, location=_where(spark, name))
    assert out.count() == 0 and out.schema == SUMMARY_SCHEMA


def test_parquet_path_read_passes_options(spark):
    path = _where(spark, f"p_{uuid.uuid4().hex[:10]}")
    spark.createDataFrame([(1,)], "k int").write.parquet(path)
    assert read_table(spark, path=path, format="parquet").collect()[0].k == 1


def test_table_report_reads_a_catalog_table_by_name(spark, small):
    from caskworks.plans.summary import store_item_summary, table_report, top_by_margin

    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    name = f"lines_{uuid.uuid4().hex[:10]}"
    write_table(lines, name, location=_where(spark, name))
    got = [tuple(r) for r in table_report(spark, name, k=20).collect()]
    want = [tuple(r) for r in top_by_margin(store_item_summary(lines, ordered=False), 20).collect()]
    assert got == want and len(got) == 20


def test_reports_from_stored_summary_match_fresh(spark, small):
    from caskworks.plans import reports
    from caskworks.plans.summary import store_item_summary

    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    fresh = store_item_summary(lines, ordered=False)
    name = f"summary_{uuid.uuid4().hex[:10]}"
    stored = load_table(lines, name, location=_where(spark, name))
    for report in (reports.top_retailers, reports.popular_categories, reports.lowest_vendors):
        assert [tuple(r) for r in report(stored).collect()] == [tuple(r) for r in report(fresh).collect()]


def test_table_report_fails_with_the_cause(spark):
    from pyspark.errors import AnalysisException

    from caskworks.plans.summary import table_report

    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        table_report(spark, f"missing_{uuid.uuid4().hex[:10]}")


def test_csv_report_names_a_missing_header(spark):
    from caskworks.operators.columns import MissingColumnsError
    from caskworks.plans.summary import csv_report

    folder = _where(spark, f"csv_{uuid.uuid4().hex[:10]}")
    header, *rows = golden.LINES_CSV.strip().split("\n")
    cut = [",".join(f for i, f in enumerate(line.split(",")) if i != 4) for line in [header, rows[0]]]
    spark.createDataFrame([(t,) for t in cut], "line_text string").coalesce(1).write.text(folder)
    with pytest.raises(MissingColumnsError, match="vendor_number"):
        csv_report(spark, folder)


def test_empty_table_has_a_profile_with_zero_rows(spark):
    from caskworks.plans.quality import column_profile

    rows = column_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(row) for row in rows] == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_named_table_is_read_with_options(spark):
    spark.range(3).createOrReplaceTempView("numbers_to_read")
    assert read_table(spark, "numbers_to_read", mergeSchema="true").count() == 3


def test_overwrite_with_other_columns_is_refused(spark):
    name = f"t_{uuid.uuid4().hex}"
    location = _where(spark, name)
    write_table(spark.sql("SELECT 1 AS k, 2 AS v"), name, location=location)
    with pytest.raises(ValueError, match="other columns"):
        write_table(spark.sql("SELECT 1 AS k, 3 AS w"), name, location=location, mode="overwrite")
    assert spark.read.table(name).collect() == [(1, 2)]


class ShelfWriter(DataSourceWriter):
    def __init__(self, folder, overwrite):
        self.folder, self.overwrite = folder, overwrite

    def write(self, rows):
        with open(f"{self.folder}/{uuid.uuid4().hex}.new", "w") as file:
            json.dump([list(row) for row in rows], file)
        return WriterCommitMessage()

    def commit(self, messages):
        names = os.listdir(self.folder)
        if self.overwrite:
            for name in names:
                if name.endswith(".json"):
                    os.rename(f"{self.folder}/{name}", f"{self.folder}/{name}.old")
        for name in names:
            if name.endswith(".new"):
                os.rename(f"{self.folder}/{name}", f"{self.folder}/{name[:-4]}.json")


class ShelfReader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        for name in os.listdir(self.folder):
            if name.endswith(".json"):
                with open(f"{self.folder}/{name}") as file:
                    yield from map(tuple, json.load(file))


class Shelf(DataSource):
    """A connector that knows its tables by name and not by path."""

    @classmethod
    def name(cls):
        return "shelf"

    def schema(self):
        return "k int, v string"

    def folder(self):
        assert "path" not in self.options
        return f"{self.options['store']}/{self.options['table']}"

    def reader(self, schema):
        return ShelfReader(self.folder())

    def writer(self, schema, overwrite):
        os.makedirs(self.folder(), exist_ok=True)
        return ShelfWriter(self.folder(), overwrite)


def test_connector_without_a_path_stores_the_table(spark, tmp_path):
    spark.dataSource.register(Shelf)
    for value in ("a", "b"):
        df = spark.createDataFrame([(1, value)], "k int, v string")
        stored = write_table(df, "kept", format="shelf", mode="overwrite", store=str(tmp_path))
        assert stored.collect() == [(1, value)]


def test_summary_reload_replaces_what_a_stopped_run_left(spark, small):
    from caskworks import jobs

    name = f"s_{uuid.uuid4().hex}"
    whole = jobs.load_table(spark, small, name)
    rows = {tuple(row) for row in whole.collect()}
    write_table(whole.limit(3), name, location=_where(spark, name), mode="overwrite")
    again = jobs.rerun_summary_load(spark, small, name)
    assert again.count() == len(rows) and {tuple(row) for row in again.collect()} == rows

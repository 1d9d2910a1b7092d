"""Core operators checked against plain Python on small inputs."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from caskworks.operators.prefix import running_total
from caskworks.sources.csvrecords import split_records


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_running_total_matches_cumulative_sum(spark, partitions):
    rng = random.Random(partitions)
    # Made-up values with many ties in the sort column.
    rows = [(i, rng.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    out = running_total(df, "v", [F.desc("v"), F.asc("id")], "cum", partitions=partitions)
    got = {r.id: r.cum for r in out.collect()}
    ordered = sorted(rows, key=lambda t: (-t[1], t[0]))
    want = dict(zip((i for i, _ in ordered), accumulate(v for _, v in ordered)))
    assert got == want


def test_records_across_files_and_empty_lines(spark):
    # Made-up export files: one ends with an empty line, one holds an empty line
    # inside a quoted field and one outside.
    files = {
        "a.csv": ["x,y", "1,2", "3,4", ""],
        "b.csv": ["x,y", '5,"six', "", 'still six"', "", "7,8"],
    }
    rows = [(f, i + 1, t) for f, lines in files.items() for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line_text string")
    got = sorted((r.file_name, r.first_line, r.field_count, r.is_malformed) for r in split_records(df).collect())
    assert got == [("a.csv", 2, 2, False), ("a.csv", 3, 2, False), ("b.csv", 2, 2, False), ("b.csv", 6, 2, False)]

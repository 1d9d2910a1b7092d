"""CSV exports: reading with Spark and splitting raw lines into records agree."""

import uuid

from pyspark.sql import functions as F
from caskworks.sources.csvrecords import CHUNK_LINES, split_records

# Made-up export lines: a quoted comma, a doubled quote, a line break inside quotes,
# an empty line, a short record, a long one and a quote inside an unquoted field.
TEXT_LINES = [
    "a,b,c",
    '1,"x, y",3',
    '2,"say ""hi""",4',
    '3,"two',
    'lines",5',
    "",
    "4,,6",
    "5,only",
    "6,7,8,9",
    '7,5" bottle,8',
    '8,"a, ""b""',
    '5" c",9',
    "9,10,11",
]


def _lines_df(spark, lines, file_name="f1.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line_text string")


def test_split_records_counts_fields(spark):
    recs = split_records(_lines_df(spark, TEXT_LINES)).orderBy("first_line").collect()
    assert [(r.first_line, r.field_count, r.is_malformed) for r in recs] == [
        (2, 3, False), (3, 3, False), (4, 3, False), (7, 3, False), (8, 2, True), (9, 4, True),
        (10, 3, False), (11, 3, False), (13, 3, False),
    ]


def test_records_across_chunk_borders(spark):
    # A quoted field opens on the last line of one chunk and closes in the next.
    n = CHUNK_LINES + 3
    lines = ["h1,h2"] + ["1,2"] * (CHUNK_LINES - 2) + ['3,"open', 'close"', "4,5", "6,7"]
    assert len(lines) == n
    recs = split_records(_lines_df(spark, lines))
    assert recs.count() == n - 2
    spanning = recs.where(F.col("first_line") == CHUNK_LINES).first()
    assert spanning.field_count == 2 and not spanning.is_malformed

"""Hand-worked cases of whole jobs, chains, assortments and returned bottles."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest

from caskworks.__main__ import main
from caskworks.plans import whole_jobs

D = dt.date.fromisoformat
LINE = (
    "invoice_and_item_number string, sale_date date, store_number bigint, store_name string, category bigint, category_name string, vendor_number string, "
    "item_number bigint, item_description string, bottle_volume_ml bigint, state_bottle_cost double, state_bottle_retail double, bottles_sold bigint, "
    "sale_dollars double, loaded_at timestamp"
)


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def new_table(spark, name):
    run = uuid.uuid4().hex[:8]
    return f"{name}_{run}", f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{run}"


def line(i, day="2021-02-03", store=1, name="A", item=1, text="Gin", vendor="7", cost=1.0, retail=2.0, n=1, sales=2.0, category=5, label="Gins", size=750, loaded=1):
    return (str(i), D(day), store, name, category, label, vendor, item, text, size, cost, retail, n, sales, dt.datetime(2021, 3, loaded))


def test_questions_are_answered_from_the_stored_table(spark):
    table = [line(i, name=f"s{i:02d}", vendor=str(i), label="Gins" if i % 2 else None, sales=float(i // 2), n=-i) for i in range(12)]
    spark.createDataFrame(table, LINE).createOrReplaceTempView("lines_for_questions")
    name, location = new_table(spark, "answers")
    for _ in range(2):  # a second run replaces the first
        found = whole_jobs.load_and_answer_questions(spark, "lines_for_questions", name, location=location)
        got = defaultdict(list)
        for question, rank, *answer in rows(found, "question", "answer_rank"):
            got[question].append(tuple(answer))
            assert rank == len(got[question])
        assert got["top_retailers"] == [(f"s{i:02d}", float(i // 2), i) for i in (10, 11, 8, 9, 6, 7, 4, 5, 2, 3)]
        assert got["popular_categories"] == [("Gins", 15.0, 36), (None, 15.0, 30)]
        assert got["lowest_vendors"] == [(str(i), float(i // 2), i) for i in range(10)]
    assert spark.table(name).count() == 12


def test_repaired_summary(spark):
    lines = spark.createDataFrame(
        [
            line(1, name="old name", vendor="n/a", text="GIN", cost=None, label="x"), line(1, name="old name", vendor="n/a", text="GIN", cost=None, label="x", loaded=9),
            line(2, day="2021-06-01", text=None, sales=5.0), line(3, day="2020-01-01", retail=9.0), line(4, store=2, item=99, text="Own", name="Unlisted", category=6, label="own label"),
        ],
        LINE,
    )
    stores = spark.createDataFrame([(1, "New Name")], "store_number bigint, store_name string")
    catalog = spark.createDataFrame(
        [(1, D("2021-01-01"), "Dry Gin", 8, 8, 700, 1.5, 2.0), (1, D("2021-05-01"), "Dry Gin II", 5, 9, 500, 1.7, 2.5)],
        "item_number bigint, valid_from date, item_description string, category bigint, vendor_number bigint, bottle_volume_ml bigint, state_bottle_cost double, state_bottle_retail double",
    )
    groups = spark.createDataFrame([(5, "Gins", "Gin"), (8, "Dry Gins", "Gin")], "category bigint, category_name string, category_group string")
    name, location = new_table(spark, "repaired")
    found = whole_jobs.repaired_summary_load(lines, stores, catalog, groups, name, location=location)
    assert rows(found, "store_name", "item_description", "state_bottle_retail") == [
        ("New Name", "Dry Gin 700ml", 8, 1.5, 2.0, "Dry Gins", 2.0, 1, 1.5, 0.5),
        ("New Name", "Dry Gin 700ml", 8, 1.0, 9.0, "Dry Gins", 2.0, 1, 1.0, 1.0),
        ("New Name", "Dry Gin II 500ml", 9, 1.0, 2.0, "Gins", 5.0, 1, 1.0, 4.0),
        ("Unlisted", "Own 750ml", 7, 1.0, 2.0, "own label", 2.0, 1, 1.0, 1.0),
    ]


def test_command_line_runs_on_a_named_table(spark, capsys):
    spark.createDataFrame([line(i, name=f"s{i}") for i in range(30)], LINE).createOrReplaceTempView("lines_for_command_line")
    name, location = new_table(spark, "command_line")
    main(["table_report", "--table", "lines_for_command_line", "--out", f"{location}/report"])
    assert spark.read.parquet(f"{location}/report").count() == 20
    main(["load_and_answer_questions", "--table", "lines_for_command_line", "--summary-table", name, "--location", location, "--out", f"{location}/answers"])
    assert spark.read.parquet(f"{location}/answers").count() == 12 and spark.table(name).count() == 30
    for wrong in (["table_report"], ["daily_store_sales", "--table", "x"], ["load_and_answer_questions", "--table", "x"]):
        with pytest.raises(SystemExit):
            main(wrong)
    capsys.readouterr()

"""Hand-worked cases of the queries on closures, histories, channels, changes and backfills."""

import datetime as dt
import math
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskworks.operators.nearest import nearest_places
from caskworks.plans import backfill, changes, channels, closures, history, similarity

D = dt.date.fromisoformat


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def test_nearest_places_equal_brute_force(spark):
    pick = random.Random(4)
    # Places all over the sphere, a town, both sides of the date line, a pole and copies.
    points = [(pick.uniform(-180, 180), math.degrees(math.asin(pick.uniform(-1, 1)))) for _ in range(150)]
    points += [(-93.6 + pick.gauss(0, 0.05), 41.6 + pick.gauss(0, 0.05)) for _ in range(150)]
    points += [(179.99, 10.0), (-179.99, 10.0), (0.0, 90.0), (120.0, 89.99), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0)]
    places = spark.createDataFrame([(i, *p, i % 3) for i, p in enumerate(points)], "id int, longitude double, latitude double, kind int")
    accept = (F.col("asked.id") != F.col("place.id")) & (F.col("place.kind") != 1)
    found = {}
    for row in nearest_places(places.where("id % 4 = 0"), places, "id", 4, accept).collect():
        found.setdefault(row.asked.id, {})[row["rank"]] = row.place.id
    vectors = [(math.cos(b) * math.cos(a), math.cos(b) * math.sin(a), math.sin(b)) for a, b in (map(math.radians, p) for p in points)]
    for i in range(0, len(points), 4):
        near = sorted((round(math.dist(vectors[i], vectors[j]), 12), j) for j in range(len(points)) if j != i and j % 3 != 1)
        assert found[i] == {rank: j for rank, (_, j) in enumerate(near[:4], 1)}
    few = nearest_places(places.where("id = 0"), places.where("id < 3"), "id", 4, accept)
    assert [row.place.id for row in few.collect()] == [2]


def test_store_closure_effect(spark):
    stores = spark.createDataFrame(
        [
            (1, D("2020-01-01"), D("2022-06-30"), "POINT (-93.0 41.0)"),
            (2, D("2020-01-01"), None, "POINT (-93.0 41.1)"),
            (3, D("2022-04-01"), None, "POINT (-93.0 41.1)"),  # opened 90 days before
            (4, D("2022-04-02"), None, "POINT (-93.0 41.0)"),  # a day too late
            (5, D("2020-01-01"), D("2022-09-28"), "POINT (-93.0 41.0)"),  # closed after exactly 90 days
            (6, D("2020-01-01"), None, "unknown"),
            (7, D("2020-01-01"), D("2023-01-01"), None),
        ],
        "store_number bigint, opened_on date, closed_on date, store_location string",
    )
    lines = spark.createDataFrame(
        [
            (2, D("2022-04-01"), 1.0), (2, D("2022-04-02"), 2.0), (2, D("2022-06-30"), 4.005), (2, D("2022-07-01"), 8.0),
            (2, D("2022-07-01"), 8.0), (2, D("2022-09-28"), -1.0), (2, D("2022-09-29"), 99.0), (2, D("2022-06-01"), float("nan")),
            (1, D("2022-12-27"), 5.0),
        ],
        "store_number bigint, sale_date date, sale_dollars double",
    )
    km = 6371 * math.radians(0.1)
    # Store 5 closes 90 days before the last line and has only stores 2 to 4 around it that last.
    found = rows(closures.store_closure_effect(stores, lines), "store_number", "neighbour_rank")
    assert [row[:3] for row in found] == [(1, 1, 2), (1, 2, 3), (5, 1, 4), (5, 2, 2), (5, 3, 3)]
    assert found[0][3] == pytest.approx(km) and found[0][4:] == (6.01, 15.0) and found[1][4:] == (0.0, 0.0)


def test_store_name_history(spark):
    names = [
        (1, "2021-01-04", "Old  Name "), (1, "2021-01-04", "NEW NAME"), (1, "2021-01-04", "old name"), (1, "2021-01-09", "Old Name"),
        (1, "2021-02-01", "b"), (1, "2021-02-01", "a"), (1, "2021-02-05", "A"), (1, "2021-02-06", "  "), (1, "2021-02-07", None),
        (1, "2021-03-01", "OLD NAME"), (2, "2021-01-05", "Ça va"),
    ]
    lines = spark.createDataFrame([(s, D(d), n) for s, d, n in names], "store_number bigint, sale_date date, store_name string")
    assert rows(history.store_name_history(lines), "store_number", "valid_from") == [
        (1, D("2021-01-04"), D("2021-01-31"), "old name"), (1, D("2021-02-01"), D("2021-02-28"), "a"),
        (1, D("2021-03-01"), None, "old name"), (2, D("2021-01-05"), None, "ça va"),
    ]


def test_month_close_restatement(spark):
    loads = [
        ("a", "2021-01-31", 10.0, "2021-02-05 23:59:59.999999"), ("b", "2021-01-02", 5.0, "2021-02-06 00:00:00"),
        ("a", "2021-01-31", 10.0, "2021-03-01 00:00:00"),  # delivered again
        ("c", "2021-01-03", None, "2021-03-02 00:00:00"), ("d", "2021-02-10", 7.0, "2021-03-06 00:00:00"), ("e", "2021-03-01", 1.0, "2021-03-02 00:00:00"),
    ]
    lines = spark.createDataFrame([(i, D(d), s, t) for i, d, s, t in loads], "id string, sale_date date, sale_dollars double, loaded string")
    lines = lines.select("id", "sale_date", "sale_dollars", F.expr("cast(concat(loaded, ' UTC') AS timestamp)").alias("loaded_at"))
    assert rows(history.month_close_restatement(lines), "month") == [(D("2021-01-01"), 10.0, 15.0, 5.0, 2), (D("2021-02-01"), 0.0, 7.0, 7.0, 1)]
    # With a longer delay January closes later and February not before the last load.
    assert rows(history.month_close_restatement(lines, close_days=6), "month") == [(D("2021-01-01"), 15.0, 15.0, 0.0, 1)]


def test_sales_by_licence_class(spark):
    licences = spark.createDataFrame(
        [(1, 1, " bar", D("2021-01-01"), D("2021-06-30")), (2, 1, "Grocery ", D("2021-06-30"), None), (3, 1, "PACKAGE", D("2021-06-30"), D("2021-07-01")),
         (4, 2, None, D("2020-01-01"), None)],
        "licence_number bigint, store_number bigint, licence_class string, valid_from date, valid_to date",
    )
    sales = [(1, "2020-12-31", 1.0), (1, "2021-06-29", 2.0), (1, "2021-06-30", 4.0), (1, "2021-06-30", 4.0), (1, "2021-07-02", 8.0), (2, "2021-05-05", 2.0), (3, "2021-05-05", None)]
    lines = spark.createDataFrame([(s, D(d), v) for s, d, v in sales], "store_number bigint, sale_date date, sale_dollars double")
    assert rows(channels.sales_by_licence_class(lines, licences), "sale_year", "channel") == [
        (None, 2020, 1, 1, 1.0, 1.0), (None, 2021, 2, 2, 2.0, 0.1), ("BAR", 2021, 1, 1, 2.0, 0.1), ("GROCERY", 2021, 1, 1, 8.0, 0.4), ("PACKAGE", 2021, 1, 2, 8.0, 0.4),
    ]


def test_county_sales_per_capita(spark):
    people = spark.createDataFrame([(7, 2020, 100), (7, 2021, None), (7, 2023, 50), (8, 2022, 9), (9, 2020, 0)], "county_number bigint, estimate_year bigint, population bigint")
    sales = [(7, "2021-05-05", 30.0, 1.0), (7, "2023-05-05", 30.0, 2.0), (8, "2021-05-05", 1.0, None), (9, "2021-05-05", 1.0, 1.0), (None, "2021-05-05", 5.0, 5.0)]
    lines = spark.createDataFrame([(c, D(d), s, v) for c, d, s, v in sales], "county_number bigint, sale_date date, sale_dollars double, volume_sold_liters double")
    assert rows(channels.county_sales_per_capita(lines, people), "county_number", "sale_year") == [
        (None, 2021, 5.0, 5.0, None, None, None), (7, 2021, 30.0, 1.0, 100, 0.3, 0.01), (7, 2023, 30.0, 2.0, 50, 0.6, 0.04),
        (8, 2021, 1.0, 0.0, None, None, None), (9, 2021, 1.0, 1.0, 0, None, None),
    ]


def test_price_change_impact(spark):
    catalog = spark.createDataFrame(
        [(1, D("2021-01-01"), 10.0), (1, D("2021-03-01"), 12.0), (1, D("2021-03-01"), 12.0), (1, D("2021-03-29"), 12.0), (1, D("2021-04-03"), 6.0), (2, D("2021-01-01"), 1.0),
         (2, D("2021-02-01"), 2.0), (1, D("2021-04-04"), 7.0)],
        "item_number bigint, valid_from date, state_bottle_retail double",
    )
    sales = [(1, "2021-02-01", 4), (1, "2021-02-28", 6), (1, "2021-03-01", -1), (1, "2021-03-28", 3), (1, "2021-03-29", 50), (2, "2021-02-01", None), (9, "2021-01-04", 1), (9, "2021-04-30", 1)]
    lines = spark.createDataFrame([(i, D(d), n) for i, d, n in sales], "item_number bigint, sale_date date, bottles_sold bigint")
    assert rows(changes.price_change_impact(catalog, lines), "item_number", "valid_from") == [
        (1, D("2021-03-01"), 10.0, 12.0, 10, 2, 0.2, -0.8), (1, D("2021-04-03"), 12.0, 6.0, 53, 0, -0.5, -1.0),
        (2, D("2021-02-01"), 1.0, 2.0, 0, 0, 1.0, None),
    ]


def test_sales_change_drivers(spark):
    catalog = spark.createDataFrame([(1, D("2020-01-01"), 8), (1, D("2021-01-01"), 5), (2, D("2020-01-01"), 5)], "item_number bigint, valid_from date, category bigint")
    groups = spark.createDataFrame([(5, "Gin"), (8, "Rum")], "category bigint, category_group string")
    sales = [
        (1, "2021-01-05", 10, 100.0), (1, "2022-01-05", 15, 180.0), (2, "2022-01-05", 1, 7.0), (3, "2021-01-05", 2, 9.0), (3, "2022-01-05", -1, -4.0),
        (1, "2022-01-05", None, 99.0), (1, "2022-01-05", 5, float("nan")), (1, "2024-01-05", 5, 5.0),
    ]
    lines = spark.createDataFrame([(i, D(d), n, s) for i, d, n, s in sales], "item_number bigint, sale_date date, bottles_sold bigint, sale_dollars double")
    # Gin: item 1 sold 5 bottles more at 10 dollars, 15 bottles 2 dollars dearer; item 2 is new.
    assert rows(changes.sales_change_drivers(lines, catalog, groups), "category_group") == [
        (None, 2022, 9.0, -4.0, 0.0, 0.0, -13.0), ("Gin", 2022, 100.0, 187.0, 50.0, 30.0, 7.0),
    ]


@pytest.mark.parametrize("common", [4, 2048])
def test_similar_stores_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(similarity.best_matches, "__defaults__", (common,))
    pick = np.random.default_rng(5)
    table = np.round(pick.gamma(0.3, 50, (60, 40)) * (pick.random((60, 40)) < 0.3), 2)
    table[7], table[8], table[9, :], table[10, :3] = table[6] * 2, table[6], 0, -5
    sales = [(s, i, float(v)) for s, row in enumerate(table) for i, v in enumerate(row) if v]
    sales += [(9, 1, 3.0), (9, 1, -3.0), (6, 0, None), (6, 0, float("inf"))]
    lines = spark.createDataFrame(sales, "store_number bigint, item_number bigint, sale_dollars double")
    found = rows(similarity.store_similarity_by_items(lines, block_size=25), "store_number", "sim_rank")
    expected = []
    for a in range(60):
        others = []
        for b in range(60):
            if a != b and table[a].any() and table[b].any():
                cosine = round(float(table[a] @ table[b] / np.linalg.norm(table[a]) / np.linalg.norm(table[b])), 9)
                others.append((-min(cosine, 1.0), b, int(((table[a] != 0) & (table[b] != 0)).sum())))
        expected += [(a, rank, b, -s, n) for rank, (s, b, n) in enumerate(sorted(others)[:3], 1) if s < 0]
    assert found == expected


def test_backfill_adds_lines_once_and_keeps_rejects(spark):
    names = [backfill.EXPORT_NAMES.get(name, name) for name in backfill.COLUMNS]
    header = ",".join(["pack", *reversed(names)])

    def record(**values):
        made_up = {"invoice_and_item_number": "A1", "date": "2021-02-03", "store_number": "7", "item_number": " 5 "} | values
        return ",".join(["12", *(made_up.get(name, "") for name in reversed(names))])

    texts = [
        header,
        record(vendor_number="260.0", sale_dollars='"$1,234.50"', store_name='"The ""Keg"", Inc"', bottles_sold="-6"),
        record(store_number="8"),  # the same id again
        *record(invoice_and_item_number="A2", date="02/03/2021", vendor_number="n/a", category_name='"Rum\nand more"').split("\n"),
        record(invoice_and_item_number="OLD"),
        record(invoice_and_item_number="A3", date="2021-02-30"),
        record(invoice_and_item_number="A4", bottles_sold="1.5"),
        record(invoice_and_item_number=""),
        "too,short",
        "",
    ]
    export = spark.createDataFrame([("f.csv", i, text) for i, text in enumerate(texts, 1)], "file_name string, line_no bigint, line_text string")
    kinds = {name: "string" if name == "vendor_number" else kind for name, kind in backfill.COLUMNS.items()}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", city string, loaded_at timestamp"
    old = ("OLD", D("2020-01-01"), 1, None, None, "9", 1, None, None, None, None, 1, 1.0, "Ames", dt.datetime(2020, 1, 2))
    lines = spark.createDataFrame([old], schema)
    run = uuid.uuid4().hex[:8]
    location = f"{spark.conf.get('spark.checkpoint.dir')}/backfill-{run}"
    added = backfill.backfill_lines(export, lines, f"lines_{run}", f"rejects_{run}", location=location)
    day = D("2021-02-03")
    assert rows(added, "invoice_and_item_number") == [
        ("A1", day, 7, 'The "Keg", Inc', None, 260, 5, None, None, None, None, -6, 1234.5),
        ("A2", day, 7, None, "Rum\nand more", None, 5, None, None, None, None, None, None),
    ]
    whole = spark.table(f"lines_{run}")
    assert whole.columns == lines.columns and sorted(r[0] for r in whole.collect()) == ["A1", "A2", "OLD"]
    assert whole.where("loaded_at IS NULL").count() == 0
    rejects = {row.reason: row.record for row in spark.table(f"rejects_{run}").collect()}
    assert set(rejects) == {"sale_date cannot be read", "bottles_sold cannot be read", "invoice_and_item_number is missing", "number of fields differs from the header"}
    assert rejects["number of fields differs from the header"] == "too,short"
    again = backfill.backfill_lines(export, whole, f"again_{run}", f"rejects_again_{run}", location=f"{location}-again")
    assert again.count() == 0 and spark.table(f"again_{run}").count() == 3

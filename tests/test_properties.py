import pytest
from pyspark.sql import functions as F

from caskworks.operators.columns import MissingColumnsError
from caskworks.plans.summary import store_item_summary
from caskworks.schema import INPUT_COLUMNS, SUMMARY_SCHEMA
from tests import golden


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/invoice_lines.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signs_and_partitioning_change_nothing(spark, data_root, folder):
    lines = _lines(spark, f"{data_root}/{folder}")
    base = _rows(store_item_summary(lines, ordered=False))
    flipped = lines.withColumns({"sale_dollars": -F.col("sale_dollars"), "bottles_sold": -F.col("bottles_sold")})
    assert _rows(store_item_summary(flipped, ordered=False)) == base
    assert _rows(store_item_summary(lines.repartition(13), ordered=False)) == base


def test_repeating_whole_cent_input_doubles_totals(spark):
    once = golden.frame(spark).where(F.col("note") != "truncation and half cent")
    single = {tuple(r[:6]): r for r in store_item_summary(once, ordered=False).collect()}
    double = store_item_summary(once.unionByName(once), ordered=False).collect()
    for r in double:
        s = single[tuple(r[:6])]
        for i in range(6, 10):
            assert r[i] == (None if s[i] is None else pytest.approx(2 * s[i]))


def test_text_and_typed_input_agree(spark, small):
    lines = _lines(spark, small)
    as_text = lines.select(*[F.col(c).cast("string").alias(c) for c in INPUT_COLUMNS])
    assert _rows(store_item_summary(as_text, ordered=False)) == _rows(store_item_summary(lines, ordered=False))


def test_empty_input_gives_empty_summary(spark):
    empty = golden.frame(spark).limit(0)
    out = store_item_summary(empty)
    assert out.schema == SUMMARY_SCHEMA
    assert out.count() == 0


def test_missing_column_fails_before_any_job(spark):
    df = golden.frame(spark).drop("vendor_number")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    with pytest.raises(MissingColumnsError, match="vendor_number"):
        store_item_summary(df)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_margin_order_and_ties(spark, small):
    rows = store_item_summary(_lines(spark, small)).collect()
    margins = [r.total_revenue_dollars for r in rows]
    present = [m for m in margins if m is not None]
    assert present == sorted(present, reverse=True)
    assert all(m is None for m in margins[len(present):])


def test_top_k_stable_under_partitioning(spark):
    from caskworks.plans.summary import top_by_margin

    data = [(f"s{i:02d}", "Same", "1", "1", "2", "10", "5", "Cat", "1") for i in range(25)]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in INPUT_COLUMNS))
    first = [r.store_name for r in top_by_margin(store_item_summary(df, ordered=False), 20).collect()]
    again = [r.store_name for r in top_by_margin(store_item_summary(df.repartition(7), ordered=False), 20).collect()]
    assert first == again == [f"s{i:02d}" for i in range(20)]


def test_preview_is_a_sub_multiset_of_enriched_lines(spark, small):
    from caskworks.plans.summary import enrich_lines, preview_rows, typed_lines

    lines = _lines(spark, small)
    shown = preview_rows(lines, 20)
    assert shown.count() == 20
    assert shown.exceptAll(enrich_lines(typed_lines(lines))).count() == 0
    assert preview_rows(lines.limit(7), 20).count() == 7


def test_command_line_runs_a_job(spark, small):
    import uuid

    from caskworks.__main__ import available_jobs, main

    assert "store_item_summary" in available_jobs() and "top_retailers" in available_jobs()
    out = f"{spark.conf.get('spark.checkpoint.dir')}/cli-{uuid.uuid4().hex}"
    main(["top_retailers", small, "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_late_arrivals_use_utc_whatever_the_session_zone(spark, small):
    from caskworks.plans.quality import late_arrivals

    lines = _lines(spark, small)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(tuple(r) for r in late_arrivals(lines).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        elsewhere = sorted(tuple(r) for r in late_arrivals(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert elsewhere == in_utc

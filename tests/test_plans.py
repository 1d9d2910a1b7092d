"""Physical plan checks: pruning at the scan, one shuffle per aggregate, top-k, no Python."""

from caskworks.plans.summary import store_item_summary, top_by_margin


def _plan(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/invoice_lines.parquet")


def test_scan_reads_only_input_columns(spark, small):
    plan = _plan(store_item_summary(_lines(spark, small), ordered=False))
    schema = plan[plan.index("ReadSchema: struct<") :].split(">", 1)[0]
    for unused in ("invoice_and_item_number", "loaded_at", "county", "item_number"):
        assert f"{unused}:" not in schema
    assert "vendor_number:" in schema


def test_group_totals_has_one_exchange(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(store_item_summary(_lines(spark, small), ordered=False))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_top_k_uses_take_ordered(spark, small):
    plan = _plan(top_by_margin(store_item_summary(_lines(spark, small), ordered=False)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_no_python_in_summary(spark, small):
    plan = _plan(store_item_summary(_lines(spark, small)))
    assert "Python" not in plan and "ArrowEval" not in plan


WRITING_OR_FITTING = {
    "load_table", "rerun_summary_load", "distinct_invoice_lines", "validate_lines", "csv_quarantine",
    "write_partitioned_lines", "store_closure_classifier", "store_kmeans_by_category_mix",
    "item_store_recommendations", "store_similarity",
}


def _plain_jobs():
    import inspect

    from caskworks import jobs

    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING_OR_FITTING
    )


def test_no_job_pairs_rows_without_a_key(spark, small):
    from caskworks import jobs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in _plain_jobs():
            plan = _plan(getattr(jobs, name)(spark, small))
            for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
                assert bad not in plan, (name, bad)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filter_on_a_key_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F

    from caskworks import jobs

    plan = _plan(jobs.daily_store_sales(spark, small).where(F.col("store_number") == 2001))
    assert "PushedFilters: [IsNotNull(store_number), EqualTo(store_number,2001)]" in plan


def test_rollup_of_no_lines_is_a_grand_total(spark, small):
    from caskworks.plans.sales import rollup_county_city_store

    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    assert [tuple(row) for row in rollup_county_city_store(lines.limit(0)).collect()] == [(None, None, None, 3, None, 0)]

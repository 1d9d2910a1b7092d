import pytest

from caskworks.plans import reports
from caskworks.plans.summary import store_item_summary, top_by_margin
from caskworks.schema import SUMMARY_SCHEMA
from tests import golden


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_summary_golden(spark, ansi):
    got = [tuple(r) for r in store_item_summary(golden.frame(spark)).collect()]
    assert got == golden.SUMMARY


def test_summary_schema(spark):
    assert store_item_summary(golden.frame(spark)).schema == SUMMARY_SCHEMA


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_reports_golden(spark, ansi):
    summary = store_item_summary(golden.frame(spark), ordered=False)
    retailers = [(r.store_name, r.total_sale_dollars) for r in reports.top_retailers(summary).collect()]
    assert retailers == golden.TOP_RETAILERS
    categories = [(r.category_name, r.total_bottles_sold) for r in reports.popular_categories(summary).collect()]
    assert categories == golden.POPULAR_CATEGORIES
    vendors = reports.lowest_vendors(summary).collect()
    assert [(r.vendor_number, r.total_sale_dollars) for r in vendors] == golden.LOWEST_VENDORS
    for r in vendors:
        assert r.sales_share == pytest.approx(r.total_sale_dollars / golden.GRAND_TOTAL)


def test_top_k_fewer_groups_than_k(spark):
    assert [tuple(r) for r in top_by_margin(store_item_summary(golden.frame(spark), ordered=False), 20).collect()] == golden.SUMMARY
    assert [tuple(r) for r in top_by_margin(store_item_summary(golden.frame(spark), ordered=False), 3).collect()] == golden.SUMMARY[:3]


def test_vendor_margin_share_golden(spark):
    summary = store_item_summary(golden.frame(spark), ordered=False)
    got = {r.vendor_number: (r.total_sale_dollars, r.total_revenue_dollars, r.margin_share)
           for r in reports.vendor_margin_share(summary).collect()}
    assert {v: (s, m) for v, (s, m, _) in got.items()} == {260: (324.5, 103.5), 35: (30.0, 10.0), 7: (16.5, 2.5), None: (2.0, 0.99)}
    assert sum(share for _, _, share in got.values()) == pytest.approx(1.0)
    assert got[260][2] == pytest.approx(103.5 / 116.99)


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_zero_sales_give_null_shares(spark, ansi):
    from pyspark.sql import functions as F

    zero = golden.frame(spark).withColumn("sale_dollars", F.lit("0.00"))
    rows = reports.lowest_vendors(store_item_summary(zero, ordered=False)).collect()
    assert rows and all(r.total_sale_dollars == 0.0 and r.sales_share is None for r in rows)
    shares = reports.vendor_margin_share(store_item_summary(zero, ordered=False)).collect()
    assert all(r.total_sale_dollars == 0.0 and r.margin_rate is None for r in shares)

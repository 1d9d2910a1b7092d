"""Model queries checked against brute force (similarity) and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from caskworks.plans import models


def _tables(spark, folder):
    return (
        spark.read.parquet(f"{folder}/invoice_lines.parquet"),
        spark.read.parquet(f"{folder}/category_groups.parquet"),
        spark.read.parquet(f"{folder}/store_directory.parquet"),
    )


def test_similarity_matches_brute_force(spark, medium):
    lines, groups, _ = _tables(spark, medium)
    mix = {r.store_number: np.array(r.mix) for r in models.category_mix(lines, groups).collect()}
    stores = sorted(mix)
    unit = {s: mix[s] / np.linalg.norm(mix[s]) for s in stores}
    expected = {}
    for s in stores:
        sims = sorted(((-float(unit[s] @ unit[o]), o) for o in stores if o != s))[:3]
        expected[s] = [(o, -v) for v, o in sims]
    # Several blocks, so that pairs across blocks are exercised too.
    got = models.store_similarity(lines, groups, block_size=7).orderBy("store_number", "sim_rank").collect()
    by_store = {}
    for r in got:
        by_store.setdefault(r.store_number, []).append((r.similar_store, r.similarity))
    assert set(by_store) == set(expected)
    for s, want in expected.items():
        assert [o for o, _ in by_store[s]] == [o for o, _ in want]
        assert np.allclose([v for _, v in by_store[s]], [v for _, v in want])


def test_closure_classifier_auc(spark, data_root):
    lines, _, stores = _tables(spark, f"{data_root}/sf0.1")
    scored, auc = models.store_closure_classifier(lines, stores)
    test_stores = stores.where(F.col("store_number") % 5 == 0).count()
    assert scored.count() == test_stores
    assert scored.where((F.col("p_closed") < 0) | (F.col("p_closed") > 1)).count() == 0
    assert auc is None or auc >= 0.85


def test_recommendations_are_unstocked(spark, small):
    lines, _, _ = _tables(spark, small)
    recs = models.item_store_recommendations(lines)
    stocked = lines.select("store_number", "item_number").distinct()
    assert recs.join(stocked, ["store_number", "item_number"]).count() == 0
    per_store = recs.groupBy("store_number").count().collect()
    assert per_store and all(r["count"] == 10 for r in per_store)


def test_forecast_shape(spark, small):
    lines, _, _ = _tables(spark, small)
    out = models.weekly_sales_forecast(lines)
    stores = lines.select("store_number").distinct().count()
    assert out.count() == 8 * stores
    assert out.where(F.col("forecast_sale_dollars") < 0).count() == 0


def test_kmeans_assigns_every_mixed_store(spark, small):
    lines, groups, _ = _tables(spark, small)
    out = models.store_kmeans_by_category_mix(lines, groups, k=3)
    assert out.count() == models.category_mix(lines, groups).count()
    assert {r.cluster for r in out.collect()} <= {0, 1, 2}


def test_kmeans_assignment_is_settled(spark, small):
    lines, groups, _ = _tables(spark, small)
    mix = {r.store_number: np.array(r.mix) for r in models.category_mix(lines, groups).collect()}
    share = {s: v / np.abs(v).sum() for s, v in mix.items()}
    assigned = {r.store_number: r.cluster for r in models.store_kmeans_by_category_mix(lines, groups, k=4).collect()}
    centres = {c: np.mean([share[s] for s, a in assigned.items() if a == c], axis=0) for c in set(assigned.values())}
    for s, c in assigned.items():
        dist = {k: float(np.sum((share[s] - v) ** 2)) for k, v in centres.items()}
        assert dist[c] <= min(dist.values()) + 1e-9


def test_forecast_beats_flat_history_mean_on_held_out_weeks(spark, data_root):
    import datetime as dt

    lines = spark.read.parquet(f"{data_root}/sf0.1/invoice_lines.parquet")
    cutoff = dt.date(2024, 10, 7)
    history = lines.where(F.col("sale_date") < F.lit(cutoff))
    forecast = models.weekly_sales_forecast(history)
    assert forecast.agg(F.min("week_start")).first()[0] == cutoff
    actual = (
        lines.where((F.col("sale_date") >= F.lit(cutoff)) & (F.col("sale_date") < F.lit(cutoff + dt.timedelta(weeks=8))))
        .groupBy("store_number", F.date_trunc("week", "sale_date").cast("date").alias("week_start"))
        .agg(F.sum("sale_dollars").alias("actual"))
    )
    baseline = (
        history.groupBy("store_number", F.date_trunc("week", "sale_date").alias("w"))
        .agg(F.sum("sale_dollars").alias("y"))
        .groupBy("store_number")
        .agg(F.avg("y").alias("flat"))
    )
    joined = actual.join(forecast, ["store_number", "week_start"]).join(baseline, "store_number")
    err = joined.agg(
        F.sum(F.abs(F.col("actual") - F.col("forecast_sale_dollars"))).alias("model"),
        F.sum(F.abs(F.col("actual") - F.col("flat"))).alias("flat"),
        F.sum(F.abs("actual")).alias("scale"),
    ).first()
    assert err.scale > 0
    assert err.model / err.scale < 0.7
    assert err.model < err.flat


def test_recommendations_hold_up_on_later_purchases(spark, data_root):
    import datetime as dt
    from collections import Counter

    lines = spark.read.parquet(f"{data_root}/sf0.1/invoice_lines.parquet")
    cut = dt.date(2024, 1, 1)
    train = lines.where(F.col("sale_date") < F.lit(cut))
    later = {tuple(r) for r in lines.where(F.col("sale_date") >= F.lit(cut)).select("store_number", "item_number").distinct().collect()}
    stocked = {tuple(r) for r in train.select("store_number", "item_number").distinct().collect()}
    recs = [tuple(r) for r in models.item_store_recommendations(train).select("store_number", "item_number").collect()]
    hit_rate = sum(r in later for r in recs) / len(recs)
    # Baseline: the ten most widely stocked items each store lacks.
    popularity = Counter(item for _, item in stocked)
    ranked = sorted(popularity, key=lambda i: (-popularity[i], i))
    baseline = []
    for store in {s for s, _ in stocked}:
        baseline += [(store, i) for i in [i for i in ranked if (store, i) not in stocked][:10]]
    base_rate = sum(r in later for r in baseline) / len(baseline)
    assert hit_rate >= 0.97 * base_rate


def test_recommendation_rounds_equal_exhaustive_scoring(spark, medium):
    from pyspark.ml.recommendation import ALS
    from pyspark.sql import Window

    lines = spark.read.parquet(f"{medium}/invoice_lines.parquet")
    got = sorted(tuple(r) for r in models.item_store_recommendations(lines).select(
        "store_number", "rec_rank", "item_number").collect())
    stocked = lines.groupBy("store_number", "item_number").agg(F.count(F.lit(1)).alias("n"))
    ratings = stocked.select(F.col("store_number").cast("int").alias("store"), F.col("item_number").cast("int").alias("item"),
                             F.log1p(F.col("n").cast("double")).alias("rating"))
    model = ALS(rank=8, implicitPrefs=True, userCol="store", itemCol="item", ratingCol="rating", seed=42,
                maxIter=10, regParam=1.0, coldStartStrategy="drop").fit(ratings)
    every = model.recommendForAllUsers(model.itemFactors.count()).select(
        F.col("store").cast("bigint").alias("store_number"), F.explode("recommendations").alias("r"))
    fresh = every.select("store_number", F.col("r.item").cast("bigint").alias("item_number"), F.col("r.rating").alias("s")) \
        .join(stocked.select("store_number", "item_number"), ["store_number", "item_number"], "left_anti")
    order = Window.partitionBy("store_number").orderBy(F.desc("s"), F.asc("item_number"))
    want = sorted(tuple(r) for r in fresh.withColumn("rec_rank", F.row_number().over(order)).where("rec_rank <= 10")
                  .select("store_number", "rec_rank", "item_number").collect())
    assert got == want


def test_recommendations_take_large_numbers(spark):
    large = 3_000_000_000
    bought = [(large + store, large + item) for store in range(12) for item in range(14) if (store + item) % 3]
    lines = spark.createDataFrame(bought, "store_number bigint, item_number bigint")
    found = models.item_store_recommendations(lines, k=3).collect()
    assert {row.store_number for row in found} == {large + store for store in range(12)} and len(found) == 36
    assert not {(row.store_number, row.item_number) for row in found} & set(bought)
    assert all(large <= row.item_number < large + 14 for row in found)

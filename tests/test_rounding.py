"""The arithmetic rounding path agrees with Spark's decimal-based round everywhere."""

import random

import pytest
from pyspark.sql import functions as F

from caskworks.functions.measures import round_half_up


def _values():
    rng = random.Random(7)
    vals = [0.0, -0.0, 1.005, -1.005, 2.675, 40.395, 13.465 * 3, 0.125, -0.125, 1e-7, -0.001, 0.5, 1.5,
            float("nan"), float("inf"), float("-inf"), 1e12 + 0.005, 123456789.125, 9.99999e8, None]
    for _ in range(4000):
        cents = rng.randint(-10**7, 10**7)
        vals.append(cents / 1000 * rng.randint(1, 120))      # half-cent unit costs times quantities
        vals.append(rng.randint(-10**6, 10**6) / 100 - rng.randint(0, 10**5) / 100)
        vals.append(rng.uniform(-1e6, 1e6))
        vals.append(rng.randint(0, 10**9) / 1000 + 0.0005)
    return vals


@pytest.mark.parametrize("scale", [0, 2, 3])
def test_matches_spark_round(spark, scale):
    df = spark.createDataFrame([(v,) for v in _values()], "x double")
    rows = df.select(round_half_up("x", scale).alias("a"), F.round("x", scale).alias("b")).collect()
    for r in rows:
        if r.b is None or r.b != r.b:
            assert (r.a is None and r.b is None) or (r.a != r.a and r.b != r.b)
        else:
            assert r.a == r.b and str(r.a) == str(r.b)

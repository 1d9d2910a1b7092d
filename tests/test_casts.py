import pytest
from pyspark.sql import functions as F

from caskworks.functions.casts import lenient_double, lenient_int
from caskworks.functions.measures import magnitude_int

INT_CASES = [
    ("260", 260), ("260.0", 260), ("12.7", 12), ("-12.7", -12), (" 42 ", 42), ("007", 7), ("\t7\n", 7),
    ("+5", 5), ("5.", 5), (".5", 0), ("-.5", 0), (".", 0), ("+.", 0),
    ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("1e3", None), ("1,000", None), ("1.2.3", None), ("1.x", None), ("x", None),
    ("+", None), ("-", None), ("", None), (None, None), ("n/a", None),
]

DOUBLE_CASES = [
    ("12.5", 12.5), (" 12.5 ", 12.5), ("-3", -3.0), ("1e3", 1000.0), ("2.5E-1", 0.25), (".5", 0.5),
    ("$15.00", None), ("1,200.50", None), ("n/a", None), ("", None), (None, None), ("NaN", None),
    ("Infinity", None), ("1d", None), ("0x10", None),
]


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_text_to_int(spark, ansi):
    df = spark.createDataFrame([(s,) for s, _ in INT_CASES], "s string")
    got = [r.i for r in df.select(lenient_int("s").alias("i")).collect()]
    assert got == [want for _, want in INT_CASES]


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_text_to_double(spark, ansi):
    df = spark.createDataFrame([(s,) for s, _ in DOUBLE_CASES], "s string")
    got = [r.d for r in df.select(lenient_double("s").alias("d")).collect()]
    assert got == [want for _, want in DOUBLE_CASES]


@pytest.mark.parametrize("ansi", [True, False], indirect=True)
def test_numeric_sources(spark, ansi):
    df = spark.createDataFrame([(5000000000, 12.9), (-7, float("nan")), (None, None)], "b bigint, d double")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    rows = df.select(
        lenient_int("b", types["b"]).alias("i"), lenient_int("d", types["d"]).alias("j"),
        magnitude_int(lenient_int("b", types["b"])).alias("m"),
    ).collect()
    assert [(r.i, r.j, r.m) for r in rows] == [(None, 12, None), (-7, None, 7), (None, None, None)]


def test_abs_of_smallest_int_is_null(spark):
    df = spark.createDataFrame([(-2147483648,), (-3,)], "q int")
    assert [r.a for r in df.select(magnitude_int("q").alias("a")).collect()] == [None, 3]


def test_round_half_away_on_shortest_form(spark):
    from caskworks.functions.measures import line_cost

    df = spark.createDataFrame([(1.005, 1), (13.465, 3), (2.675, 1), (-0.001, 1)], "c double, q int")
    got = [r.x for r in df.select(line_cost("c", "q").alias("x")).collect()]
    assert got == [1.01, 40.39, 2.68, 0.0]


def test_exact_sum_matches_decimal_arithmetic(spark):
    import random
    from decimal import Decimal

    from caskworks.functions.aggregates import money_total

    rng = random.Random(3)
    # Made-up amounts with up to six decimals, both signs, across the fast and slow paths.
    values = [rng.randint(-10**9, 10**9) / 10 ** rng.randint(0, 6) for _ in range(3000)]
    values += [rng.randint(-10**17, 10**17) / 10**6 for _ in range(200)]
    values += [0.005, -0.005, 1.005, float("nan"), float("inf"), 2e12, None]
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, v double")
    got = {r.g: r.t for r in df.groupBy("g").agg(money_total("v").alias("t")).collect()}
    for g in range(7):
        exact = sum(
            Decimal(repr(v)) for i, v in enumerate(values)
            if i % 7 == g and v is not None and v == v and abs(v) != float("inf")
        )
        assert got[g] == float(exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))


def test_large_money_is_summed_exactly(spark):
    from caskworks.functions.aggregates import exact_sum, money_total

    large = spark.createDataFrame([(2e12,), (5.0,), (-3.25e15,), (None,), (float("nan"),), (float("inf"),)], "v double")
    assert large.where("v > 0").agg(money_total("v")).first()[0] == 2000000000005.0
    assert large.agg(money_total("v")).first()[0] == -3.25e15 + 2e12 + 5
    many = spark.range(12_000_000).select(F.lit(9e11).alias("v"))
    assert many.agg(exact_sum("v")).first()[0] == 12_000_000 * 9 * 10**11
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e30,)], "v double").agg(exact_sum("v")).collect()

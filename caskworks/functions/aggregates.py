"""Aggregate expressions for money and quantities.

Double sums depend on the order of addition, which differs with partitioning. Money is
therefore accumulated exactly, to the micro-dollar: each value is split into billions,
whole dollars and micro-dollars, all summed as 64-bit integers (fixed-width aggregation
buffers that stay inside generated code, unlike wide decimal buffers), and the sums are
combined into a decimal once per group, then rounded to cents half away from zero and
returned as double. NaN and infinite values are skipped like NULL; a finite value of 1e24
or more fails the query by name instead of being left out.

Values with up to six decimals (all money here has at most three) are summed exactly:
below 1e9 the split is exact in double arithmetic, because the value differs from its
shortest decimal form by far less than half a micro-dollar, and larger values take a
decimal path. Digits beyond the sixth are rounded to the nearest micro-dollar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal form of a money value: six decimal places, values below 1e22.
MONEY_ACCUMULATOR = T.DecimalType(28, 6)
# Money values are split into billions, whole dollars and micro-dollars.
MICROS = 1_000_000
BILLION = 1_000_000_000
_LARGEST = 1e24
_LARGE = T.DecimalType(30, 6)
_RESULT = T.DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_value(value: Column | str) -> Column:
    """The value as an exact decimal; NULL for NULL, NaN, infinite or huge values."""
    return _col(value).try_cast(MONEY_ACCUMULATOR)


def _parts(value: Column | str) -> tuple[Column, Column, Column]:
    """Billions, whole dollars and micro-dollars that add up to the value."""
    v = _col(value).cast(T.DoubleType())
    size = F.abs(v)
    valid = ~F.isnan(v) & (size < float("inf"))
    small = size < BILLION
    whole = F.floor(v)
    micros = F.floor((v - whole) * MICROS + 0.5)
    too_large = F.raise_error(F.concat(F.lit("money value too large to sum: "), v.cast("string"))).cast(T.LongType())
    billions = F.when(size < _LARGEST, F.floor(v / BILLION).cast(T.LongType())).otherwise(too_large)
    rest = v.try_cast(_LARGE) - F.floor(v / BILLION).try_cast(T.DecimalType(16, 0)) * F.lit(BILLION).cast(T.DecimalType(10, 0))
    rest_whole = F.floor(rest)
    rest_micros = (rest - rest_whole) * MICROS

    def split(if_small: Column, if_large: Column) -> Column:
        return F.when(valid, F.when(small, if_small).otherwise(if_large)).cast(T.LongType())

    return split(F.lit(0), billions), split(whole, rest_whole), split(micros, rest_micros)


def _combined(billions: Column, whole: Column, micros: Column) -> Column:
    large = F.sum(billions).cast(T.DecimalType(19, 0)) * F.lit(BILLION).cast(T.DecimalType(10, 0))
    small = F.sum(whole).cast(_RESULT) + F.sum(micros).cast(_RESULT) / F.lit(MICROS).cast(T.DecimalType(7, 0))
    return (large + small).cast(_RESULT)


def exact_sum(value: Column | str) -> Column:
    """Exact sum of a double money column as ``decimal(38,6)``; NULL when nothing is left.

    Skips NULL, NaN and infinite values. Usable inside ``agg``.
    """
    return _combined(*_parts(value))


def exact_sum_or_zero(value: Column | str) -> Column:
    """Exact sum like :func:`exact_sum`, 0 when nothing is left to add."""
    return F.coalesce(exact_sum(value), F.lit(0).cast(_RESULT))


def exact_weighted_sum(value: Column | str, weight: Column | str) -> Column:
    """Exact sum of ``value * weight`` for an integer ``weight`` (such as a copy count)."""
    w = _col(weight).cast(T.LongType())
    return _combined(*(part * w for part in _parts(value)))


def to_cents(value: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return it as double."""
    return F.round(_col(value), scale).cast(T.DoubleType())


def money_total(value: Column | str, scale: int = 2) -> Column:
    """Exact sum rounded to cents, as double; NULL when nothing is left to add."""
    return to_cents(exact_sum(value), scale)


def money_sum(value: Column | str, scale: int = 2) -> Column:
    """Money total of a column, rounded to cents (alias of :func:`money_total`)."""
    return money_total(value, scale)


def quantity_sum(value: Column | str) -> Column:
    """Sum of a quantity without rounding; an int column widens to a 64-bit total."""
    return F.sum(_col(value).cast(T.LongType()))

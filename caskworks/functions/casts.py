"""Lenient casts that turn dirty values into NULL instead of failing.

Spark 4 runs with ANSI mode on, where a plain cast of junk text throws. These casts
give the same result with ANSI mode on or off: they never fail and never drop a row.
Numeric input only needs a range check; text input is matched against the accepted
number syntax first, so that nothing outside it (`1e3` for an int, `$15.00`, `1,000`,
`NaN`) slips through a permissive parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text with an optional sign, digits and a fraction, padded by white space. The
# fraction is dropped (truncation toward zero) and a lone sign gains a zero, so
# `260.0` reads as 260, `-12.7` as -12 and `.5` as 0.
_FRACTIONAL_INT_TEXT = r"^\s*([+-]?)(\d*)\.\d*\s*$"

# A plain or exponent decimal number, optionally signed and padded.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _is_text(data_type: T.DataType | None) -> bool:
    return data_type is None or isinstance(data_type, T.StringType)


def lenient_int(col: Column | str, source_type: T.DataType | None = None) -> Column:
    """Cast to int: integers keep their value, numeric text truncates, the rest is NULL.

    ``source_type`` is the input column's type when known; text is assumed otherwise.
    Values outside the int range become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if _is_text(source_type):
        c = F.regexp_replace(c, _FRACTIONAL_INT_TEXT, "$10$2")
    elif isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        c = F.when(F.isnan(c.cast("double")) == F.lit(False), c)
    return c.try_cast(T.IntegerType())


def lenient_double(col: Column | str, source_type: T.DataType | None = None) -> Column:
    """Cast to double: numbers keep their value, decimal text is parsed, the rest is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if _is_text(source_type):
        c = F.when(c.rlike(_DECIMAL_TEXT), c)
    return c.try_cast(T.DoubleType())


_CASTERS = {"int": lenient_int, "double": lenient_double}


def lenient_cast(col: str, target: str, source_type: T.DataType | None = None) -> Column:
    """Lenient cast of ``col`` to ``target`` (``int`` or ``double``)."""
    try:
        caster = _CASTERS[target]
    except KeyError:
        raise ValueError(f"no lenient cast to {target!r}; use one of {sorted(_CASTERS)}") from None
    return caster(col, source_type)

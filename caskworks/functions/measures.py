"""Per-line measures: unsigned amounts, line cost, line margin and the item label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskworks.schema import INVOICE_NUMBER_LENGTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def magnitude(value: Column | str) -> Column:
    """Absolute value, so that a return counts like a sale."""
    return F.abs(_col(value))


def magnitude_int(value: Column | str) -> Column:
    """Absolute value of an int; NULL where it does not fit an int (-2147483648)."""
    return F.abs(_col(value).cast("bigint")).try_cast("int")


# Bounds of the arithmetic rounding path (see ``round_half_up``).
_FAST_SCALED_LIMIT = 1e9
_HALF_MARGIN = 1e-6


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form (1.005 gives 1.01).

    This is the result of Spark's ``round``, which builds a decimal from every value.
    Most values are rounded here in double arithmetic instead: for ``y = value *
    10**scale`` below 1e9 in magnitude, ``y`` differs from the scaled decimal form by
    less than 2e-7, so unless the fraction of ``y`` lies within 1e-6 of one half,
    ``floor(|y| + 0.5)`` is the correctly rounded integer, and dividing it by
    ``10**scale`` gives the same double as the decimal result. Values near a half
    (such as 1.005), large, NaN or infinite values take Spark's ``round``.
    """
    if scale < 0:
        return F.round(_col(value), scale)
    c = _col(value)
    factor = float(10**scale)
    y = F.abs(c * factor)
    fast = F.signum(c) * F.floor(y + 0.5) / factor + 0.0
    safe = (y < _FAST_SCALED_LIMIT) & (F.abs(y - F.floor(y) - 0.5) >= _HALF_MARGIN)
    return F.when(safe, fast).otherwise(F.round(c, scale))


def line_cost(unit_cost: Column | str, quantity: Column | str, scale: int = 2) -> Column:
    """Unit cost times quantity, rounded half away from zero to ``scale`` places.

    Rounding is on the shortest decimal form of the product, so 1.005 gives 1.01.
    """
    return round_half_up(_col(unit_cost) * _col(quantity), scale)


def line_margin(amount: Column | str, cost: Column | str, scale: int = 2) -> Column:
    """Gross margin of a line: amount minus the already rounded cost, rounded again."""
    return round_half_up(_col(amount) - _col(cost), scale)


def item_label(name: Column | str, size: Column | str, unit: str = "ml") -> Column:
    """Name, a space, the size and its unit: `Clear` and 750 give `Clear 750ml`.

    ``concat`` propagates NULL, so a missing name or size gives a NULL label.
    """
    return F.concat(_col(name), F.lit(" "), _col(size).cast("string"), F.lit(unit))


def invoice_number(line_id: Column | str) -> Column:
    """Invoice part of a line id: `INV-` and the first ten digits."""
    return F.substring(_col(line_id), 1, INVOICE_NUMBER_LENGTH)

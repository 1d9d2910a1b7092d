"""Column expressions: lenient casts, line measures, exact money sums, text cleaning."""

from caskworks.functions.aggregates import (
    exact_sum,
    money_sum,
    money_total,
    quantity_sum,
    to_cents,
)
from caskworks.functions.casts import lenient_cast, lenient_double, lenient_int
from caskworks.functions.measures import (
    invoice_number,
    item_label,
    line_cost,
    line_margin,
    magnitude,
    magnitude_int,
    round_half_up,
)
from caskworks.functions.text import fold_name, normalize_spaces

__all__ = [
    "exact_sum",
    "fold_name",
    "invoice_number",
    "item_label",
    "lenient_cast",
    "lenient_double",
    "lenient_int",
    "line_cost",
    "line_margin",
    "magnitude",
    "magnitude_int",
    "money_sum",
    "money_total",
    "normalize_spaces",
    "quantity_sum",
    "round_half_up",
    "to_cents",
]

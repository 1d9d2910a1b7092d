"""Text cleaning for names typed by hand on invoices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_spaces(value: Column | str) -> Column:
    """Trim and collapse every run of white space (Unicode-aware) to one space."""
    c = F.col(value) if isinstance(value, str) else value
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def fold_name(value: Column | str) -> Column:
    """Name compared without regard to case or spacing."""
    return F.lower(normalize_spaces(value))

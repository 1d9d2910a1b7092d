"""Find rows that were delivered more than once, without moving whole rows between tasks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_repeated(df: DataFrame, keep: Iterable[str], ignored: Iterable[str] = ("loaded_at",)) -> GroupedData:
    """Group the rows that are equal in all columns but the ``ignored`` ones.

    Only the columns in ``keep`` can be read afterwards. The others are compared by a digest of
    128 bits, so a table may be wide and the groups still small. NULL equals NULL.
    """
    keep = list(keep)
    skipped = {*keep, *ignored}
    # A hash passes over NULL, so each value comes with a mark that tells whether there is one.
    values = [part for name in df.columns if name not in skipped for part in (F.col(name).isNull(), F.col(name))]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"_digest_{seed}") for seed in (0, 1)] if values else []
    return df.groupBy(*keep, *digest)

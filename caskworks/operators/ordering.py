"""Sorts, top-k and previews with a fixed tie order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_columns(measure: str, descending: bool = True, ties: Iterable[str] = ()) -> list[Column]:
    """Sort expressions: ``measure`` first with NULL last, then ``ties`` ascending, NULL last."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return [first, *[F.asc_nulls_last(t) for t in ties]]


def sort_by(df: DataFrame, measure: str, descending: bool = True, ties: Iterable[str] = ()) -> DataFrame:
    """Total order over the whole DataFrame (range exchange plus local sorts)."""
    return df.orderBy(*sort_columns(measure, descending, ties))


def top_k(
    df: DataFrame, measure: str, k: int = 20, descending: bool = True, ties: Iterable[str] = ()
) -> DataFrame:
    """First ``k`` rows in sort order.

    ``limit`` directly after ``orderBy`` is planned as ``TakeOrderedAndProject``: each
    partition keeps its best ``k`` rows and only those reach the final merge, so no
    full sort or range shuffle of the input happens. With ``ties`` naming a unique key
    the result does not depend on partitioning.
    """
    return sort_by(df, measure, descending, ties).limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, without sorting: a cheap look that scans only what it needs."""
    return df.limit(n)

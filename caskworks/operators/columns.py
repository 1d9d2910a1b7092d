"""Projection and typing of input columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from caskworks.functions.casts import lenient_cast


class MissingColumnsError(ValueError):
    """Raised, before any job runs, when required input columns are absent."""

    def __init__(self, missing: list[str], available: list[str]):
        self.missing = missing
        super().__init__(
            f"missing required column(s): {', '.join(missing)}; available: {', '.join(available)}"
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail naming every absent column. Reads only the schema, so no job runs."""
    available = df.columns
    missing = [c for c in columns if c not in available]
    if missing:
        raise MissingColumnsError(missing, available)


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep ``columns`` in the given order and drop every other column."""
    columns = list(columns)
    require_columns(df, columns)
    return df.select(*columns)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place with lenient casts; dirty values become NULL.

    All casts go into one ``withColumns`` projection, keeping the logical plan short.
    """
    require_columns(df, types)
    source_types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {name: lenient_cast(name, target, source_types[name]) for name, target in types.items()}
    )

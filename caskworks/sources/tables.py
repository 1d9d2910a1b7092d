"""Warehouse tables: read by name or path, write whole tables safely.

Readers stay lazy, so filters and column selections a caller adds later reach the
scan (Parquet pushdown and pruning). Writers never expose a half-written table: data
goes to a fresh folder first and the catalog entry is pointed at it only after the
write has succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    """Raised when a write in the default mode finds its target table present."""


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Spark's ``spark.checkpoint.dir`` names storage that every executor can reach, so
    tables written there survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to shared storage")
    return "/".join([root.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's ``spark.checkpoint.dir``."""
    root = shared_work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def read_table(
    spark: SparkSession,
    name: str | None = None,
    *,
    path: str | None = None,
    format: str | None = None,
    **options,
) -> DataFrame:
    """Read a whole table, with no filter, keeping its own schema and rows.

    ``name`` without a format or path reads a catalog table or view, with any options. Otherwise ``format`` and ``options``
    are passed through unchanged to the data source (Parquet by default), with
    ``path`` as its location when given.
    """
    if name is not None and format is None and path is None:
        return spark.read.options(**options).table(name)
    reader = spark.read.format(format or "parquet").options(**options)
    if name is not None:
        reader = reader.option("table", name)
    return reader.load(path) if path is not None else reader.load()


def read_named_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Register ``folder/<name>.parquet`` as a view called ``name`` for each name."""
    frames = {}
    for name in names:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def write_table(
    df: DataFrame,
    name: str,
    *,
    location: str | None = None,
    format: str = "parquet",
    mode: str = "error",
    **options,
) -> DataFrame:
    """Write ``df`` whole to catalog table ``name`` and return the table read back.

    ``mode="error"`` refuses to write when the table exists and leaves it unchanged.
    ``mode="overwrite"`` writes to a new folder under ``location`` and then points the
    table at it in one catalog update, so a reader sees either the old or the new
    content, never a partial one, and a rerun after a failed attempt leaves exactly
    the content of one clean run. Earlier folders are left in place for the caller's
    retention policy. An overwrite with other columns or types is refused before anything
    is written. ``location`` must be shared storage.

    Without a ``location`` the data source ``format`` stores the table itself, as warehouse
    connectors do: it gets the name as option ``table``, with ``options`` and the mode, and
    how a stopped or repeated write ends is up to it.
    """
    spark = df.sparkSession
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}; use 'error' or 'overwrite'")
    if location is None:
        df.write.format(format).options(**options).option("table", name).mode(mode).save()
        return read_table(spark, name, format=format, **options)
    exists = spark.catalog.tableExists(name)
    if exists and mode in ("error", "errorifexists"):
        raise TableExistsError(f"table {name} already exists")
    if exists:
        held = [(f.name, f.dataType) for f in spark.read.table(name).schema]
        new = [(f.name, f.dataType) for f in df.schema]
        if held != new:
            raise ValueError(f"table {name} has other columns than the new content; drop it or write to another name")
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.format(format).options(**options).mode("errorifexists").save(version)
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    if exists:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source=format)
    return spark.read.table(name)

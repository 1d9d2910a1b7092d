"""Global running totals without funnelling the data through one task.

A window ordered over a whole DataFrame runs in a single partition. Here rows are
range-partitioned on the order instead, each partition's total is computed, the few
partition totals are summed along the partition order, and every row adds its running
total inside its partition to that offset. The partitioned rows are checkpointed to the
session's reliable checkpoint folder first, so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskworks.sources.tables import ensure_checkpoint_dir


def running_total(
    df: DataFrame,
    value: Column | str,
    order: Sequence[Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must be a total order (end it with a unique key) so the result is
    deterministic. ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value) if isinstance(value, str) else value
    ranged = (
        df.withColumn("_v", v)
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_totals = ranged.groupBy("_part").agg(F.sum("_v").alias("_pt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select("_part", F.coalesce(F.sum("_pt").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_v").over(inside))
    # ``offsets`` has one row per range partition: its size is bounded by ``n``.
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop("_v", "_part", "_off", "_local")

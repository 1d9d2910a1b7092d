"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.sources.tables import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has bigint columns ``a`` and ``b``. In each round every node's neighbours are
    tied to the smallest of them, first from the larger side and then from the smaller; this
    keeps nodes connected, never adds links and ends with a star around each component's
    smallest node. Rounds are checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ties = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours of each node to its smallest neighbour or itself.
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours of each node, and the node itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        joined = large.join(least, F.col("a") == F.col("n"))
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(joined.select("a", F.col("m").alias("b")))
        ties = small.where("a <> b").distinct().checkpoint()
        now = ties.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now

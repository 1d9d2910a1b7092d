"""Shard documents by a tree of weighted hash draws over regions, racks and shards.

A document descends the tree by its id alone. At each node every child draws
``-ln(u) / weight`` with ``u`` from the hash of id and child; the smallest draw wins, so
children win in proportion to their weight. Giving a child more weight only makes its own
draws smaller: documents move into subtrees that gained weight, or out of subtrees that
lost it, and nowhere else. A shard in a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Region, rack and shard numbers, with the weight of each shard.
Topology = Mapping[int, Mapping[int, Mapping[int, float]]]
#: Documents numbered together in one task.
NUMBERED_ROWS = 100_000


def even_topology(shards: int, per_rack: int = 4, racks: int = 2) -> Topology:
    """Shards of weight 1 that fill racks, and racks that fill regions, in order."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node: Mapping | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _draw(key: Column, level: str, children: Mapping[int, Mapping | float]) -> Column:
    """The child that wins this key; ties go to the smaller number."""
    draws = []
    for child, node in sorted(children.items()):
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        unit = (drawn + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(unit) / F.lit(float(_weight(node)))).alias("draw"), F.lit(child).alias("child")))
    return (F.array_min(F.array(*draws))["child"]) if len(draws) > 1 else F.lit(min(children))


def _descend(parent: Column, options: Mapping[int, Column]) -> Column:
    chosen = F.lit(None).cast("int")
    for number, winner in options.items():
        chosen = F.when(parent == number, winner).otherwise(chosen)
    return chosen


def with_shard(rows: DataFrame, key: str, topology: Topology, name: str) -> DataFrame:
    """Add the shard that each row's ``key`` descends to, as column ``name``."""
    racks = {rack: shards for region in topology.values() for rack, shards in region.items()}
    region, rack = f"_{name}_region", f"_{name}_rack"
    return (
        rows.withColumn(region, _draw(F.col(key), "region", topology))
        .withColumn(rack, _descend(F.col(region), {r: _draw(F.col(key), "rack", x) for r, x in topology.items()}))
        .withColumn(name, _descend(F.col(rack), {r: _draw(F.col(key), "shard", x) for r, x in racks.items()}))
        .drop(region, rack)
    )


def shard_documents(docs: DataFrame, topology: Topology, grown: Topology) -> DataFrame:
    """Put every document into a shard, with its slot there and its shard in a ``grown`` tree.

    Returns doc_id, size (UTF-8 bytes of the text and 8 more), text_crc32, law, shard, slot
    and grown_shard. Slots number the documents of a shard from 0 without gaps. There is one
    row per input row: repeated rows get slots of their own, and rows without a doc_id share
    a shard. A null text counts as empty; other columns are ignored.

    Slots come from the sizes of small hash ranges of each shard, so no task sorts a whole
    shard, and equal rows are counted before they are shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    shards = sum(len(rack) for region in topology.values() for rack in region.values())
    ranges = docs.count() // (shards * NUMBERED_ROWS) + 1
    placed = with_shard(with_shard(slim, "doc_id", topology, "shard"), "doc_id", grown, "grown_shard")
    placed = placed.withColumn("_range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    place = ["shard", "_range"]
    counted = placed.groupBy(*place, "doc_id", "size", "text_crc32", "grown_shard").agg(F.count("*").alias("_copies"))
    totals = counted.groupBy(*place).agg(F.sum("_copies").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*place, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*place).orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0))).join(starts, place)
    copies = numbered.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    slot = F.col("_start") + F.col("_before") + F.col("_copy")
    return copies.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", slot.alias("slot"), "grown_shard")

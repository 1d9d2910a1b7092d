"""Stores that buy the same items, by exact cosine similarity of their sales per item.

Stores are dealt into blocks, and every task compares two blocks. The items with most weight
in both are multiplied as dense matrices. Cauchy-Schwarz bounds what the other, rare items can
still add to a pair, and only pairs that may be among a store's best are finished with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.functions.aggregates import exact_sum_or_zero
from caskworks.sources.tables import ensure_checkpoint_dir

#: Items of two blocks that are multiplied as dense matrices.
COMMON_ITEMS = 2048
#: Decimals of a similarity; pairs that agree in them tie.
DECIMALS = 9
RESULT = "store_number bigint, similar_store bigint, similarity double, shared_items bigint"


def item_vectors(lines: DataFrame) -> DataFrame:
    """Per store, the items whose sales do not sum to 0 and these sums, as two arrays."""
    sums = lines.groupBy("store_number", "item_number").agg(exact_sum_or_zero("sale_dollars").cast("double").alias("sales"))
    rows = F.array_sort(F.collect_list(F.struct("item_number", "sales")))
    vectors = sums.where("sales <> 0").groupBy("store_number").agg(rows.alias("rows"))
    return vectors.select("store_number", F.col("rows.item_number").alias("items"), F.col("rows.sales").alias("sales"))


class Block:
    """Unit vectors of some stores: flat arrays of item and value.

    A block may hold millions of items, so its stores are gone through one by one instead of
    with more arrays of that length.
    """

    def __init__(self, rows: pa.Table) -> None:
        items, sales = rows.column("items").combine_chunks(), rows.column("sales").combine_chunks()
        self.stores = rows.column("store_number").to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])
        self.items, self.value = items.flatten().to_numpy(), sales.flatten().to_numpy().copy()
        for number in range(len(self.stores)):
            value = self.value[self.row(number)]
            value /= np.sqrt(np.sum(value**2))

    def split(self, common: np.ndarray) -> np.ndarray:
        """Move the values of the common items to a dense matrix; ``rest`` has the norms of what stays."""
        dense, self.rest = np.zeros((len(self.stores), len(common))), np.zeros(len(self.stores))
        for number in range(len(self.stores)):
            items, value = self.items[self.row(number)], self.value[self.row(number)]
            place = np.minimum(np.searchsorted(common, items), len(common) - 1)
            is_common = common[place] == items
            dense[number, place[is_common]] = value[is_common]
            value[is_common] = 0
            self.rest[number] = np.sqrt(np.sum(value**2))
        return dense

    def row(self, number: int) -> slice:
        return slice(self.starts[number], self.starts[number + 1])


def best_matches(left: Block, right: Block, k: int, common_items: int = COMMON_ITEMS) -> pa.Table:
    """The ``k`` stores of the right block most similar to each store of the left."""
    weights = pa.concat_tables([pa.table({"item": block.items, "weight": block.value**2}) for block in (left, right)])
    weights = weights.group_by("item").aggregate([("weight", "sum")]).sort_by([("weight_sum", "descending"), ("item", "ascending")])
    common = np.sort(weights.column("item")[:common_items].to_numpy())
    similar = left.split(common) @ right.split(common).T
    itself = left.stores[:, None] == right.stores[None, :]
    # How far rare items can move each product, and the k-th best product that is certain.
    slack = left.rest[:, None] * right.rest[None, :]
    sure = np.where(itself, -np.inf, similar - slack)
    least = np.partition(sure, -k, axis=1)[:, -k] if len(right.stores) >= k else np.full(len(left.stores), -np.inf)
    open_pairs = (similar + slack >= least[:, None] - 10.0**-DECIMALS) & (slack > 0)
    for a, b in zip(*np.nonzero(open_pairs)):
        mine, other = left.row(a), right.row(b)
        _, i, j = np.intersect1d(left.items[mine], right.items[other], assume_unique=True, return_indices=True)
        similar[a, b] += left.value[mine][i] @ right.value[other][j]
    similar = np.where(itself | ((slack > 0) & ~open_pairs), -1, np.minimum(np.round(similar, DECIMALS), 1.0))
    best = np.lexsort((np.broadcast_to(right.stores, similar.shape), -similar), axis=1)[:, :k]
    a, b = np.repeat(np.arange(len(left.stores)), best.shape[1]), best.ravel()
    a, b = a[similar[a, b] > 0], b[similar[a, b] > 0]
    shared = [len(np.intersect1d(left.items[left.row(i)], right.items[right.row(j)], assume_unique=True)) for i, j in zip(a, b)]
    columns = [left.stores[a], right.stores[b], similar[a, b], np.array(shared, np.int64)]
    return pa.table(columns, names=["store_number", "similar_store", "similarity", "shared_items"])


def store_similarity_by_items(lines: DataFrame, k: int = 3, block_size: int = 1024) -> DataFrame:
    """For each store, the ``k`` stores whose sales per item are most alike.

    Exact: all pairs of stores are considered, those that cannot be among the best only by
    their bounds. Returns at most ``k`` rows per store, similarities above 0 only.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    vectors = item_vectors(lines).checkpoint()
    blocks = max(1, -(-vectors.count() // block_size))
    block = F.pmod(F.xxhash64("store_number"), F.lit(blocks))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = vectors.select("*", F.lit(True).alias("is_left"), block.alias("a"), others.alias("b"))
    right = vectors.select("*", F.lit(False).alias("is_left"), others.alias("a"), block.alias("b"))

    def compare(rows: pa.Table) -> pa.Table:
        is_left = rows.column("is_left")
        sides = [rows.filter(is_left), rows.filter(pa.compute.invert(is_left))]
        if not all(map(len, sides)):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())],
                            names=["store_number", "similar_store", "similarity", "shared_items"])
        return best_matches(*map(Block, sides), k)

    # One task for each pair of blocks, as their work is even and their size is not.
    tasks = min(blocks * blocks, 100_000)
    dealt = left.unionByName(right).repartition(tasks, "a", "b")
    found = dealt.groupBy("a", "b").applyInArrow(compare, RESULT)
    order = Window.partitionBy("store_number").orderBy(F.desc("similarity"), "similar_store")
    ranked = found.withColumn("sim_rank", F.row_number().over(order).cast("int")).where(F.col("sim_rank") <= k)
    return ranked.select("store_number", "sim_rank", "similar_store", "similarity", "shared_items")

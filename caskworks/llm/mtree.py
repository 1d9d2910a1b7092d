"""Exact search for the largest inner products, with a paged M-tree in every partition.

Vectors are given one more component that lifts all of them to the same length, so the
largest inner products with a query belong to its nearest neighbours in a metric space.
Pivots part the space into cells of a few thousand vectors. A cell is an M-tree of pages:
each page has a routing vector, the radius that covers its entries, its distance to the
cell's routing vector, and the distance of every entry to its own. A query visits pages in
the order of their least possible distance and stops where none can hold a better vector;
by the triangle inequality the stored distances rule out pages and entries before their
distance to the query is computed.

Each query first searches its own cell, which gives it a score to beat. Queries and cells
then meet in a grid of tasks, each with a fragment of either, so neither side is broadcast.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.sources.tables import ensure_checkpoint_dir

SCALE = 64
#: Vectors in a cell and in a page, about; most pivots; queries that a task holds.
CELL, PAGE = 4096, 128
PIVOTS = 1024
FRAGMENT = 20_000

POINT = "vec_id bigint, point binary, norm bigint, size bigint"
#: Squared lengths from here on are refused, as inner products might not fit 64 bits.
LONGEST = 9.2e18
STATE = "query_id bigint, point binary, home bigint, found array<bigint>, scores array<bigint>"


def integer_points(vectors: DataFrame) -> DataFrame:
    """``floor(64 * x)`` of each component, packed, the squared length and the number of components.

    Leaves out vectors that are null, empty or hold a null or non-finite value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                values = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all():
                    values = np.floor(SCALE * values)
                    if values @ values >= LONGEST:
                        raise OverflowError(f"vector {vec_id} is too long: its inner products may not fit 64 bits")
                    values = values.astype(np.int64)
                    rows.append((vec_id, pack(values), int(values @ values), len(values)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), [pa.int64(), pa.binary(), pa.int64(), pa.int64()])], ["vec_id", "point", "norm", "size"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, POINT)


def pack(values: np.ndarray) -> bytes:
    """32-bit components, or 64-bit ones and one more byte where those are too narrow."""
    return values.astype(np.int32).tobytes() if np.abs(values).max() < 1 << 31 else values.tobytes() + b"w"


def matrix(points: list[bytes]) -> np.ndarray:
    """Packed points of one number of components, as rows."""
    if any(len(point) % 4 for point in points):
        return np.array([np.frombuffer(point[:-1], np.int64) if len(point) % 4 else np.frombuffer(point, np.int32) for point in points], np.float64)
    return np.frombuffer(b"".join(points), np.int32).reshape(len(points), -1).astype(np.float64)


def inner(a: np.ndarray, b: np.ndarray, top: int) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles would round."""
    if top < 1 << 52:
        return a @ b.T
    return a.astype(np.int64) @ b.T.astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray, top: int) -> np.ndarray:
    """Distances of stored vectors once all are lifted to the squared length ``top``."""
    lift_a, lift_b = (np.sqrt(np.maximum(top - (x * x).sum(axis=1), 0)) for x in (a, b))
    return np.sqrt(np.maximum(2 * (top - a @ b.T - np.outer(lift_a, lift_b)), 0))


class Tree:
    """The M-tree of a cell: two levels of nodes above its vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, top: int) -> None:
        routing = points[:: max(1, min(PAGE, len(points)))]
        to_routing = distances(points, routing, top)
        page = to_routing.argmin(axis=1)
        order = np.lexsort((ids, page))
        self.ids, self.points, page = ids[order], points[order], page[order]
        self.points = self.points.astype(np.int32 if np.abs(points).max() < 1 << 31 else np.int64)
        self.to_page = to_routing[order, page]
        used, self.starts = np.unique(page, return_index=True)
        self.ends = np.append(self.starts[1:], len(page))
        self.routing = routing[used]
        self.radius = np.maximum.reduceat(self.to_page, self.starts)
        self.to_cell = distances(self.routing, points[:1], top)[:, 0]
        self.root = points[:1]


class Searches:
    """The best vectors so far of a fragment of queries."""

    def __init__(self, rows: list[tuple], k: int, top: int) -> None:
        self.ids = np.array([row[0] for row in rows], np.int64)
        self.packed = [row[1] for row in rows]
        self.points = matrix(self.packed)
        self.home = np.array([row[2] for row in rows], np.int64)
        self.top, self.k = top, k
        self.found = np.full((len(rows), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(rows), k), np.iinfo(np.int64).min)
        for i, row in enumerate(rows):
            self.found[i, : len(row[3])], self.scores[i, : len(row[4])] = row[3], row[4]
        self.reach = (self.points**2).sum(axis=1) + top

    def farthest(self, who: np.ndarray) -> np.ndarray:
        """Distance beyond which a vector scores below the worst kept, with room for rounding."""
        worst = self.scores[who, -1].astype(np.float64)
        least = np.sqrt(np.maximum(self.reach[who] * (1 + 1e-9) + 1e-3 - 2 * np.maximum(worst, -self.reach[who]), 0))
        # Short distances between long vectors are off by up to the root of a rounding error.
        return least + 1e-6 * np.sqrt(self.reach[who])

    def away(self, who: np.ndarray, routing: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.reach[who, None] - 2 * self.points[who] @ routing.T, 0))

    def visit(self, tree: Tree, who: np.ndarray) -> None:
        """Best-first search of a tree by the queries ``who``."""
        if not len(who):
            return
        to_root = self.away(who, tree.root)
        least = np.maximum(np.abs(to_root - tree.to_cell) - tree.radius, 0)
        open_pages = np.flatnonzero((least <= self.farthest(who)[:, None]).any(axis=0))
        to_page = np.full(least.shape, np.inf)
        to_page[:, open_pages] = self.away(who, tree.routing[open_pages])
        least = np.maximum(least, to_page - tree.radius)
        order = np.argsort(least, axis=1)
        rows = np.arange(len(who))
        for turn in range(len(tree.starts)):
            page = order[rows, turn]
            rows = rows[least[rows, page] <= self.farthest(who[rows])]
            if not len(rows):
                return
            page = order[rows, turn]
            for number in np.unique(page):
                here = rows[page == number]
                self.read(tree, number, who[here], to_page[here, number])

    def read(self, tree: Tree, page: int, who: np.ndarray, to_page: np.ndarray) -> None:
        entries = slice(tree.starts[page], tree.ends[page])
        gap = np.abs(to_page[:, None] - tree.to_page[None, entries])
        near = np.flatnonzero((gap <= self.farthest(who)[:, None]).any(axis=0)) + tree.starts[page]
        ids = tree.ids[near]
        scores = inner(self.points[who], tree.points[near].astype(np.float64), int(self.reach.max())).astype(np.int64)
        scores[self.ids[who, None] == ids] = np.iinfo(np.int64).min
        better = np.flatnonzero((scores >= self.scores[who, -1:]).any(axis=1)) if len(near) else near[:0]
        if len(better):
            scores = np.hstack([self.scores[who[better]], scores[better]])
            found = np.hstack([self.found[who[better]], np.broadcast_to(ids, (len(better), len(ids)))])
            found[scores == np.iinfo(np.int64).min] = np.iinfo(np.int64).max
            best = np.lexsort((found, -scores.astype(np.float64) if self.top < 1 << 52 else ~scores), axis=1)
            scores, found = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
            # A vector stored again takes no second place; left in, it would crowd out others.
            again = np.zeros(scores.shape, bool)
            again[:, 1:] = (scores[:, 1:] == scores[:, :-1]) & (found[:, 1:] == found[:, :-1])
            scores[again], found[again] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
            best = np.argsort(again, axis=1, kind="stable")[:, : self.k]
            self.scores[who[better]] = np.take_along_axis(scores, best, 1)
            self.found[who[better]] = np.take_along_axis(found, best, 1)

    def states(self) -> pa.RecordBatch:
        held = [scores > np.iinfo(np.int64).min for scores in self.scores]
        columns = [
            pa.array(self.ids), pa.array(self.packed, pa.binary()), pa.array(self.home),
            pa.array([x[h] for x, h in zip(self.found, held)], pa.list_(pa.int64())),
            pa.array([x[h] for x, h in zip(self.scores, held)], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "point", "home", "found", "scores"])


def build(points: DataFrame, top: int) -> DataFrame:
    """One row per cell of ``points`` with a ``cell``: the cell and its packed tree."""

    def grow(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        tree = Tree(ids, matrix(table["point"].to_pylist()), top)
        return pa.table({"cell": table["cell"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    return points.select("cell", "vec_id", "point").groupBy("cell").applyInArrow(grow, "cell bigint, tree binary")


def meet(queries: DataFrame, trees: DataFrame, k: int, top: int, at_home: bool) -> DataFrame:
    """Search the trees with each ``place`` by the queries with the same place."""
    none = F.lit(None)
    rows = queries.select("place", "query_id", "point", "home", "found", "scores", none.cast("bigint").alias("cell"), none.cast("binary").alias("tree"))
    cells = trees.select(
        "place", none.cast("bigint").alias("query_id"), none.cast("binary").alias("point"), none.cast("bigint").alias("home"),
        none.cast("array<bigint>").alias("found"), none.cast("array<bigint>").alias("scores"), "cell", "tree",
    )
    together = rows.union(cells).repartition("place").sortWithinPartitions("place", F.col("cell").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, searches = None, [], None
        for batch in batches:
            for at, *query, cell, tree in zip(*(column.to_pylist() for column in batch.columns)):
                if at != place:
                    if searches or waiting:
                        yield (searches or Searches(waiting, k, top)).states()
                    place, waiting, searches = at, [], None
                if tree is None:
                    waiting.append(query)
                elif waiting or searches:
                    if searches is None:
                        searches, waiting = Searches(waiting, k, top), []
                    searches.visit(pickle.loads(tree), np.flatnonzero((searches.home == cell) == at_home))
        if searches or waiting:
            yield (searches or Searches(waiting, k, top)).states()

    return together.mapInArrow(run, STATE)


def top_products(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query vector.

    Queries are the rows whose vec_id is divisible by ``every``. Returns query_id, rank from
    1, vec_id and score, the inner product of the components as ``floor(64 * x)``; ties go
    to the smaller vec_id, and a query with fewer than ``k`` others gets all of them. Vectors
    are compared with those of as many components. Left out are rows without a vec_id and
    vectors that are null, empty or hold null or non-finite components; a vector whose inner
    products may not fit 64 bits is an error. A repeated query row is answered once, and a
    row that is stored repeatedly is found once; equal vectors of different ids are each
    found. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    points = integer_points(vectors.where("vec_id IS NOT NULL")).checkpoint()
    sizes = points.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("top")).orderBy("size").collect()
    pairs = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for size, n, top in sizes:
        pairs = pairs.union(best_pairs(points.where(F.col("size") == size), n, top, k, every))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_pairs(points: DataFrame, n: int, top: int, k: int, every: int) -> DataFrame:
    """For each query at least its ``k`` best among ``n`` points of one number of components."""
    spark = points.sparkSession
    chosen = points.orderBy(F.xxhash64("vec_id")).limit(min(PIVOTS, n // (CELL // 2) + 1)).collect()
    pivots = matrix([row.point for row in chosen])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = distances(matrix(batch.column(1).to_pylist()), pivots, top).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nearest)], ["vec_id", "point", "pivot"])

    placed = points.mapInArrow(assign, "vec_id bigint, point binary, pivot bigint").checkpoint()
    parts = {row.pivot: row.n // CELL + 1 for row in placed.groupBy("pivot").agg(F.count("*").alias("n")).collect()}
    split = F.element_at(F.create_map(*(F.lit(x).cast("bigint") for pair in parts.items() for x in pair)), F.col("pivot"))
    placed = placed.withColumn("cell", F.col("pivot") * (1 << 32) + F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), split))
    placed = placed.select("vec_id", "point", "cell").checkpoint()
    trees = build(placed, top).checkpoint()

    nothing = F.array().cast("array<bigint>")
    queries = placed.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), "point", F.col("cell").alias("home"), nothing.alias("found"), nothing.alias("scores")
    )
    seeded = meet(queries.withColumn("place", F.col("home")), trees.withColumn("place", F.col("cell")), k, top, True).checkpoint()
    lines = seeded.count() // FRAGMENT + 1
    columns = int(spark.conf.get("spark.sql.shuffle.partitions")) // lines + 1
    line, column = F.pmod(F.xxhash64("query_id"), F.lit(lines)), F.pmod(F.xxhash64("cell"), F.lit(columns))
    everywhere = meet(
        seeded.withColumn("place", F.explode(F.sequence(line * columns, line * columns + (columns - 1)))),
        trees.withColumn("place", F.explode(F.sequence(column, column + (lines - 1) * columns, F.lit(columns).cast("bigint")))),
        k, top, False,
    )
    return everywhere.select("query_id", F.explode(F.arrays_zip("found", "scores")).alias("x")).select(
        "query_id", F.col("x.found").alias("vec_id"), F.col("x.scores").alias("score")
    )

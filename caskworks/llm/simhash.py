"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most three bits differ in at most three of their eight
bytes, so they share at least five bytes at their positions. Four bytes of either half
hold three of these five, hence an index on every three positions of a half brings all
such pairs together. In each posting list the shared positional bytes of a pair are
tallied, pairs with fewer than the guaranteed five are dropped, and the bits of the rest
are compared. Equal fingerprints are merged before that, and a list passes on a tree of
links and not its pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.llm.components import components
from caskworks.llm.words import text_slices
from caskworks.sources.tables import ensure_checkpoint_dir

SEED = 42
BYTES = 8
#: Most differing bits that the index finds all pairs for.
MOST_BITS = 3
#: Three byte positions of either half; bytes are numbered from the lowest.
INDEX = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
#: Longer posting lists are split by further bytes before pairs are compared.
LONG_LIST = 2048
#: Postings looked through at once.
CHUNK = 400_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """Hashes of the runs of ``words`` words of a text; of all its words if it has fewer."""
    found = text.translate(LOWER).split()
    joined = b" ".join(found)
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(joined, SEED)] if found else []
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(ends[: len(found) - words] + 1).tolist()]
    ends = [*ends[words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in over half of them."""
    prints = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return prints
    # Eight counters of a byte are added at once; a block is short enough not to overflow.
    blocks = -(-sizes[full] // 255)
    first = np.cumsum(blocks) - blocks
    start = np.repeat(np.cumsum(sizes[full]) - sizes[full], blocks)
    start += 255 * (np.arange(len(start)) - np.repeat(first, blocks))
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, start)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        bits = (2 * counts > sizes[full, None]).astype(np.uint64) << np.arange(shift, 64, 8, dtype=np.uint64)
        prints[full] |= np.bitwise_or.reduce(bits, axis=1)
    return prints


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``print``, the 64-bit fingerprint of the whole text, for every row."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                data, cuts = data.tobytes(), offsets.tolist()
                hashes = [np.array(shingle_hashes(data[a:b], words), np.uint64) for a, b in zip(cuts, cuts[1:])]
                prints = majority_bits(np.concatenate(hashes), np.array([len(x) for x in hashes]))
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return rows.mapInArrow(run, "doc_id bigint, print bigint")


def close_pairs(keys: np.ndarray, prints: np.ndarray, bits: int, used: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints with equal ``keys``, which are sorted, that are within ``bits``."""
    change = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], change]), np.concatenate([change, [len(keys)]])
    long = ends - starts > LONG_LIST
    free = [i for i in range(BYTES) if i not in used]
    if len(free) > MOST_BITS:
        # Of any four more positions, a close pair shares at least one.
        for start, end in zip(starts[long], ends[long]):
            for position in free[: MOST_BITS + 1]:
                byte = (prints[start:end] >> np.uint64(8 * position)) & np.uint64(255)
                order = np.argsort(byte, kind="stable")
                for a, b in close_pairs(byte[order], prints[start:end][order], bits, (*used, position)):
                    yield start + order[a], start + order[b]
    else:
        long[:] = False
    run_end = np.repeat(np.where(long, starts, ends), ends - starts)
    left, step = np.arange(len(keys)), 0
    while True:
        step += 1
        left = left[left + step < run_end[left]]
        if not len(left):
            return
        differ = prints[left] ^ prints[left + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        likely = np.flatnonzero(shared >= BYTES - bits)
        close = likely[np.bitwise_count(differ[likely]) <= bits]
        if len(close):
            yield left[close], left[close] + step


def as_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest it is connected to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    tied = label != np.arange(len(nodes))
    return nodes[tied], nodes[label[tied]]


def links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``bits`` of each other.

    ``prints`` has distinct fingerprints ``print`` with a bigint ``node`` each.
    """

    def key(number: int, positions: tuple[int, ...]):
        parts = [F.shiftleft(F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255)), 8 * i) for i, p in enumerate(positions)]
        return parts[0] + parts[1] + parts[2] + F.lit(number << 24)

    postings = prints.select("print", "node", F.explode(F.array(*(key(i, p) for i, p in enumerate(INDEX)))).alias("key"))
    postings = postings.repartition("key").sortWithinPartitions("key").select("key", "print", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys, prints, nodes) -> Iterator[pa.RecordBatch]:
            found, waiting = [], 0
            for a, b in close_pairs(keys, prints, bits):
                found.append((nodes[a], nodes[b]))
                waiting += len(a)
                if waiting > CHUNK:
                    found, waiting = [as_stars(*map(np.concatenate, zip(*found)))], 0
            if found:
                stars = as_stars(*map(np.concatenate, zip(*found)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars], ["a", "b"])

        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [column.to_numpy() for column in batch.columns]
            held = [np.concatenate(x) for x in zip(held, [new[0], new[1].view(np.uint64), new[2]])]
            if len(held[0]) > CHUNK:
                cut = np.searchsorted(held[0], held[0][-1])
                yield from linked(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        yield from linked(*held)

    return postings.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints of ``words``-word shingles are within ``bits``.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that
    can be reached over such links, the document's own included; one row per input row.
    Texts without words, null ones too, have fingerprint zero and are linked like others.
    Rows without a doc_id only take part where their fingerprint also occurs with one;
    else their component_id is null. Other columns are ignored.
    """
    if bits > MOST_BITS:
        raise ValueError(f"the index finds fingerprints within {MOST_BITS} bits, not {bits}")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Copies of a common text share a fingerprint. Their rows are dealt to so many slots that none
    # holds more than an even share of all rows; few fingerprints can exceed that share.
    share = marked.count() // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("node"), F.ceil(F.count("*") / share).alias("slots"))
    found = components(links(distinct.where("node IS NOT NULL").select("print", "node"), bits)).withColumnRenamed("node", "linked")
    groups = distinct.join(found, F.col("node") == F.col("linked"), "left")
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))
    groups = groups.select("print", F.coalesce("component", "node").alias("component_id"), slots.alias("slot"))
    common = F.broadcast(distinct.where("slots > 1").select("print", "slots"))
    dealt = marked.join(common, "print", "left").withColumn("slot", F.coalesce(F.pmod("row", "slots"), F.lit(0)))
    return dealt.join(groups, ["print", "slot"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, words: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, all columns.

    Of repeated rows of a document one stays; rows without a doc_id all stay.
    """
    groups = near_duplicates(docs, words, bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    first = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.doc_id"))
    known = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"))
    # Rows without a doc_id stay where they are, since they would all meet in one task.
    return known.withColumn("first", first).where("first = 1").select("row.*").union(docs.where("doc_id IS NULL"))

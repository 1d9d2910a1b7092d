"""Remove passages that occur earlier in the corpus, with suffix trees split by prefix.

Every word starts a suffix of its document. Suffixes are split into groups that fit in memory,
and the sorted suffixes of a group are the leaves of its subtree: leaves that agree in a whole
window of words hang below one deep inner node, a repeat. All but the earliest of these windows
are removed. The words themselves are compared, never only hashes of them.

Neighbouring suffixes share most of their words, so they are sent together. Among the suffixes
that start inside a window, one has the prefix of ``PREFIX`` words with the least code; that
prefix decides the group. Equal windows have it in common, and so do some eight windows in a row,
which travel as one stretch of text. Prefixes too common for one group are passed over, and
a window of nothing else is dealt by all of its words.

Each task passes on just the earliest suffix of those that it sees agree, so a passage that a
third of all documents share stays a few rows for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskworks.llm.packing import grouped_rows, numbers, planes
from caskworks.llm.words import WHITE, mix, run_codes, text_slices, word_bounds, word_codes

WINDOW = 20
#: Words of the prefixes that split the suffixes.
PREFIX = 4
#: Documents from which common prefixes are told: a hundredth of all, and about this many at least.
SAMPLE_DOCS, SAMPLE_EVERY = 2000, 100
#: Bytes of text whose suffixes a task compares and packs at once, and removals it packs at once.
BLOCK_BYTES = 3 << 20
BLOCK_REMOVED = 2_000_000
#: Groups for each shuffle partition of the session, at least.
GROUPS = 4
#: Suffixes of a group, about, where that many groups would hold more.
GROUP_SUFFIXES = 1 << 19
#: Set in the codes that are passed over while a window has others.
COMMON = np.uint64(1 << 63)
#: Columns of the rows that take suffixes to their groups.
STRETCHES = ["group", "text", "lengths", "counts", "docs", "places"]


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``first`` on."""
    before = np.cumsum(counts) - counts
    return np.repeat(first - before, counts) + np.arange(counts.sum())


def word_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Words of these lengths that stand in ``data`` without anything between them."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def later_copies(words: pa.Array, start: np.ndarray, docs: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes agree in ``window`` words with an earlier one.

    A suffix starts at word ``start`` of ``words``, which is word ``place`` of its document.
    Earlier means in a smaller doc_id, or earlier in the same document.
    """
    later = np.zeros(len(start), bool)
    if len(start) < 2:
        return later
    ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    # A suffix whose code is its own agrees with no other; only the rest need be sorted by words.
    codes = run_codes(mix(ids + np.uint64(1)), window)[start]
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    leaves = order[np.append(same, False) | np.append(False, same)]
    if not len(leaves):
        return later
    bits = max(int(ids.max()).bit_length(), 1)
    keys = []
    for first in range(0, window, 64 // bits):
        key = np.zeros(len(leaves), np.uint64)
        for n in range(first, min(first + 64 // bits, window)):
            key = (key << np.uint64(bits)) | ids[start[leaves] + n]
        keys.append(key)
    order = np.lexsort((place[leaves], docs[leaves], *reversed(keys)))
    leaves = leaves[order]
    parted = np.zeros(len(leaves), bool)
    parted[0] = True
    for key in keys:
        key = key[order]
        parted[1:] |= key[1:] != key[:-1]
    node = np.flatnonzero(parted)
    earliest = np.repeat(leaves[node], np.diff(np.append(node, len(leaves))))
    later[leaves] = (docs[leaves] != docs[earliest]) | (place[leaves] != place[earliest])
    return later


def least_prefixes(codes: np.ndarray, window: int, common: np.ndarray) -> np.ndarray:
    """For the window at each word, the least code of a prefix inside it that is not common.

    Windows without one have a code of all their words.
    """
    length = min(PREFIX, window)
    if len(codes) < window:
        return codes[:0]
    least = prefix_codes(codes, length)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, least), len(common) - 1)] == least
        least = np.where(known, COMMON, least)
    width, places = 1, window - length + 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if places > width:
        least = np.minimum(least[: width - places], least[places - width :])
    return np.where(least == COMMON, mix(run_codes(codes, window)) | COMMON, least)


def prefix_codes(codes: np.ndarray, length: int) -> np.ndarray:
    return mix(run_codes(codes, length)) & ~COMMON


def plan_groups(docs: DataFrame, window: int, group_suffixes: int) -> tuple[int, np.ndarray]:
    """The number of groups, and the codes of prefixes that may decide on more suffixes than one holds.

    Both come from a sample of the documents, since they only decide how the work is split.
    """
    every = min(docs.count() // SAMPLE_DOCS + 1, SAMPLE_EVERY)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    length = min(PREFIX, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, _ = word_bounds(data, offsets)
                if len(starts) >= length:
                    found, counts = np.unique(prefix_codes(word_codes(data, starts, ends), length), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["code", "n"])

    counted = sample.mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    # Every place of a prefix can decide on as many windows as have it inside.
    many = F.col("n") * every * (window - length + 1) > group_suffixes
    total, common = counted.agg(F.sum("n"), F.collect_list(F.when(many, F.col("code")))).first()
    least = GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, (total or 0) * every // group_suffixes) + 1, np.sort(np.array(common, np.int64).view(np.uint64))


def stretches(
    words: pa.Array, first: np.ndarray, key: np.ndarray, docs: np.ndarray, place: np.ndarray, window: int, groups: int
) -> pa.RecordBatch:
    """One row for each group with the suffixes that start at the words ``first``.

    Suffixes in a row with the same key are one stretch: its document, its place there, how
    many suffixes start in it, and its words.
    """
    fresh = (np.diff(first) != 1) | (np.diff(place) != 1) | (key[1:] != key[:-1])
    begin = np.flatnonzero(np.append(True, fresh))
    counts = np.diff(np.append(begin, len(first)))
    group = (key[begin] % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    begin, counts, group = begin[order], counts[order], group[order]
    sent = words.take(pa.array(ranges(first[begin], counts + window - 1)))
    _, offsets, data = sent.buffers()
    offsets, data = np.frombuffer(offsets, np.int64)[: len(sent) + 1], np.frombuffer(data, np.uint8)
    until = np.cumsum(counts + window - 1)
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    zstd = pa.Codec("zstd", compression_level=3)
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        edges = offsets[(until[a - 1] if a else 0) : until[b - 1] + 1]
        text = zstd.compress(data[edges[0] : edges[-1]].tobytes(), asbytes=True)
        lengths = zstd.compress(planes(np.diff(edges).astype(np.int32)), asbytes=True)
        at = begin[a:b]
        rows.append((int(group[a]), text, lengths, planes(counts[a:b].astype(np.int32)), planes(docs[at]), planes(place[at])))
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], STRETCHES)


def removed_windows(docs: DataFrame, window: int, groups: int, common: np.ndarray) -> DataFrame:
    """Windows that also start earlier, as packed ``docs`` and ``places`` by group of doc_id."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, data, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                starts, ends, before = word_bounds(data, offsets)
                counts = np.diff(before)
                suffixes = np.maximum(counts - window + 1, 0)
                if not suffixes.any():
                    continue
                first, owner = ranges(before[:-1], suffixes), np.repeat(ids[a:b], suffixes)
                place = ranges(np.zeros(b - a, np.int64), suffixes).astype(np.int32)
                words = word_column(data[~WHITE[data]], ends - starts)
                later = later_copies(words, first, owner, place, window)
                new = ~later
                key = least_prefixes(word_codes(data, starts, ends), window, common)[first[new]]
                yield stretches(words, first[new], key, owner[new], place[new], window, groups)
                if later.any():
                    marks = grouped_rows(owner[later] % groups, {"docs": owner[later], "places": place[later]})
                    none = pa.nulls(marks.num_rows, pa.binary())
                    yield pa.RecordBatch.from_arrays([marks.column(0), none, none, none, *marks.columns[1:]], STRETCHES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed: list[tuple[np.ndarray, np.ndarray]] = []
        leaves: list[tuple[np.ndarray, ...]] = []
        current = None

        def subtree() -> None:
            if leaves:
                data, lengths, counts, ids, place = map(np.concatenate, zip(*leaves))
                leaves.clear()
                size = counts + window - 1
                first, ids, place = ranges(np.cumsum(size) - size, counts), np.repeat(ids, counts), ranges(place, counts).astype(np.int32)
                later = later_copies(word_column(data, lengths), first, ids, place, window)
                removed.append((ids[later], place[later]))

        def packed() -> Iterator[pa.RecordBatch]:
            if sum(len(ids) for ids, _ in removed):
                ids, place = map(np.concatenate, zip(*removed))
                # In order of document and place the numbers compress best.
                order = np.lexsort((place, ids))
                ids, place = ids[order], place[order]
                yield grouped_rows(ids % groups, {"docs": ids, "places": place})
            removed.clear()

        zstd = pa.Codec("zstd")
        for batch in batches:
            for row in range(batch.num_rows):
                group, text, lengths, counts, ids, place = (column[row].as_py() for column in batch.columns)
                if group != current:
                    subtree()
                    current = group
                    if sum(len(x) for x, _ in removed) > BLOCK_REMOVED:
                        yield from packed()
                ids, place = numbers(ids, np.int64), numbers(place, np.int32)
                if text is None:
                    removed.append((ids, place))
                    continue
                counts = numbers(counts, np.int32).astype(np.int64)
                n_words = int(counts.sum()) + len(counts) * (window - 1)
                lengths = numbers(zstd.decompress(lengths, 4 * n_words, asbytes=True), np.int32)
                data = np.frombuffer(zstd.decompress(text, int(lengths.sum()), asbytes=True), np.uint8)
                leaves.append((data, lengths, counts, ids, place))
        subtree()
        yield from packed()

    sent = docs.mapInArrow(split, "group int, text binary, lengths binary, counts binary, docs binary, places binary")
    return sent.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "group int, docs binary, places binary")


def cut(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray, bounds: tuple[np.ndarray, ...], layout: bool) -> pa.Array:
    """Texts without the words marked in ``gone``.

    With ``layout`` the other words keep the white space after them, else one space parts them.
    """
    starts, ends, first = bounds
    edge = np.zeros(len(data) + 1, np.int8)
    if layout:
        until = np.append(starts[1:], len(data))
        last = first[1:][np.diff(first) > 0] - 1
        until[last] = offsets[1:][np.diff(first) > 0]
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, until[gone], -1)
        kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
    else:
        stay = np.flatnonzero(~gone)
        text = np.searchsorted(first, stay, "right")
        spaced = stay[:-1][text[1:] == text[:-1]]
        data = data.copy()
        data[ends[spaced]] = 0x20
        edge[starts[stay]] += 1
        edge[ends[stay]] -= 1
        kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
        kept[ends[spaced]] = True
    lengths = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, layout: bool = True, keep: tuple[str, ...] = (), group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document of smaller doc_id, or earlier in the same one; windows are
    judged on the texts as given. Returns doc_id, the ``keep`` columns, n_words, n_removed
    and kept_text, in which words keep their white space or, without ``layout``, are parted
    by one space. There is one row per input row. A null text has no words. Rows without a
    doc_id neither lose words nor make others lose any. Rows that share a doc_id count as
    one document, so exact repeats of a row stay alike. Other columns are ignored.
    ``group_suffixes`` is about how many suffixes one task compares at once.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups, common = plan_groups(texts, window, group_suffixes)
    removed = removed_windows(texts, window, groups, common)
    rows = docs.select(
        F.coalesce(F.pmod(F.col("doc_id").cast("long"), F.lit(groups)), F.lit(0)).cast("int").alias("_group"),
        F.lit(None).cast("binary").alias("_docs"), F.lit(None).cast("binary").alias("_places"),
        F.col("text").cast("string").alias("_text"), F.col("doc_id").cast("long").alias("doc_id"), *keep,
    )
    kept = rows.schema.fields[4:]
    marks = removed.select(
        F.col("group").alias("_group"), F.col("docs").alias("_docs"), F.col("places").alias("_places"),
        F.lit(None).cast("string").alias("_text"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in kept),
    )
    # The marks of a group of documents come before its texts.
    together = rows.union(marks).repartition("_group").sortWithinPartitions("_group", F.col("_docs").isNull())
    fields = [*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, marks, ready = None, [], None
        for batch in batches:
            group = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if current != group[a]:
                    current, marks, ready = group[a], [], None
                split = part.num_rows - part.column(1).null_count
                for ids, place in zip(part.column(1)[:split].to_pylist(), part.column(2)[:split].to_pylist()):
                    marks.append((numbers(ids, np.int64), numbers(place, np.int32)))
                part = part.slice(split)
                if not part.num_rows:
                    continue
                if ready is None:
                    ids, place = map(np.concatenate, zip(*marks)) if marks else (np.zeros(0, np.int64), np.zeros(0, np.int32))
                    order = np.argsort(ids, kind="stable")
                    ready = ids[order], place[order]
                for first, last, data, offsets in text_slices(part.column(3)):
                    rows = part.slice(first, last - first)
                    bounds = word_bounds(data, offsets)
                    ids = rows.column(4).fill_null(0).to_numpy()
                    known = rows.column(4).is_valid().to_numpy(zero_copy_only=False)
                    low, high = np.searchsorted(ready[0], ids), np.where(known, np.searchsorted(ready[0], ids, "right"), 0)
                    cover = np.zeros(len(bounds[0]) + 1, np.int64)
                    for row in np.flatnonzero(high > low):
                        at = bounds[2][row] + ready[1][low[row] : high[row]].astype(np.int64)
                        np.add.at(cover, np.minimum(at, bounds[2][row + 1]), 1)
                        np.add.at(cover, np.minimum(at + window, bounds[2][row + 1]), -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    totals = np.concatenate([[0], np.cumsum(gone)])[bounds[2]]
                    new = [pa.array(np.diff(bounds[2]), pa.int64()), pa.array(np.diff(totals), pa.int64()), cut(data, offsets, gone, bounds, layout)]
                    yield pa.RecordBatch.from_arrays([*rows.columns[4:], *new], names)

    return together.mapInArrow(run, T.StructType(fields))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Words, removed words and SHA-256 of the kept words of every document."""
    found = remove_repeats(docs, layout=False)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with ``text`` and ``n_chars`` as they are without repeats."""
    packed = docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name not in ("text", "n_chars"))).alias("row"))
    found = remove_repeats(packed, keep=("row",))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return found.select(*(new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))

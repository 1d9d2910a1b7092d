"""Find documents that contain items of a benchmark, with DataFrame functions only.

Windows of an item's size are cut from the documents and fingerprinted with SimHash. Each
fingerprint is looked up in a multi-index of the items' fingerprints: eight blocks of eight
bits, each probed for all values within two bits. Two fingerprints that differ in at most 23
bits differ in at most two bits of some block, so none of these is missed; windows as similar
as 0.8 differ in ten bits on average and practically never in more. What the index finds is
held against the item itself.

A window that is similar shares a run of five words with the item. So only windows around such
runs are fingerprinted, at every place from which a similar window can start.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskworks.sources.tables import shared_work_dir

WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, PROBED_BITS = 8, 8, 2
#: Largest distance at which some block is sure to be within PROBED_BITS.
RADIUS = BLOCKS * (PROBED_BITS + 1) - 1
#: Rows, or elements of their arrays, up to which a table may be sent to every executor.
SMALL_ROWS = 1_000_000
PROBES = [sum(1 << bit for bit in bits) for n in range(PROBED_BITS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    bare = F.btrim(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def run_codes(codes: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, from the hashes of the words."""
    last = F.size(codes) - length
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(length))))


def shingles(words: Column) -> Column:
    """Runs of five words in sorted order; fewer words are one run."""
    last = F.greatest(F.size(words) - WORDS, F.lit(0))
    return F.array_sort(F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i + 1, WORDS), " ")))


def told_apart(runs: Column) -> Column:
    """Sorted shingles in which further copies of one have their number before them."""

    def numbered(run: Column, i: Column) -> Column:
        copy = i + 1 - F.array_position(runs, run)
        return F.when(copy > 0, F.concat_ws(" ", copy.cast("string"), run)).otherwise(run)

    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), runs).otherwise(F.transform(runs, numbered))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    half = F.size(hashes) / 2

    def bit(number: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), number)
        count = F.size(F.filter(hashes, lambda x: x.bitwiseAND(one) != 0))
        return F.when(count > half, one).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, n: all_.bitwiseOR(bit(n)))


def fingerprinted(passages: DataFrame) -> DataFrame:
    """Add the shingles of ``words``, told apart, and ``print``, their SimHash; drop the words."""
    runs = passages.withColumn("runs", shingles(F.col("words"))).withColumn("shingles", told_apart(F.col("runs")))
    hashed = runs.withColumn("hashes", F.transform("shingles", lambda x: F.xxhash64(x)))
    return hashed.withColumn("print", simhash(F.col("hashes"))).drop("words", "runs", "hashes")


def block(fingerprint: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, BLOCK_BITS * number).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def small(table: DataFrame, parts: Column | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it is proven small.

    ``parts`` counts the elements of each row where rows differ in size.
    """
    size = table.agg(F.sum(F.lit(1) if parts is None else parts)).first()[0] or 0
    return F.broadcast(table) if size <= SMALL_ROWS else table


def stored(table: DataFrame) -> DataFrame:
    """Write an intermediate table to shared storage and read it from there."""
    path = shared_work_dir(table.sparkSession, "caskworks", "decontaminate", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, the windows of an item's size that may be similar to it: ``start``, ``size``.

    A similar window and the item agree in a run of words, five or, for shorter items, all.
    The window starts where the run puts the item's start, give or take the words that may
    have been added or lost.
    """
    codes = F.transform("words", lambda x: F.xxhash64(x))
    hashed = items.select(F.size("words").alias("size"), codes.alias("codes"))
    found = None
    for (length,) in hashed.select(F.least("size", F.lit(WORDS))).distinct().collect():
        fits = F.col("size") >= WORDS if length == WORDS else F.col("size") == length
        anchors = hashed.where(fits).select("size", F.posexplode(run_codes(F.col("codes"), length)).alias("place", "code"))
        anchors = small(stored(anchors.distinct()))
        runs = docs.select("doc_id", codes.alias("codes")).select("doc_id", F.posexplode(run_codes(F.col("codes"), length)).alias("at", "code"))
        at = runs.join(anchors, "code").select("doc_id", "size", (F.col("at") - F.col("place")).alias("start"))
        if length < WORDS:
            # Equal short runs are all alike; the first speaks for them.
            at = runs.join(anchors, "code").groupBy("doc_id", "size", "code").agg(F.min("at").alias("start")).drop("code")
        found = at if found is None else found.unionByName(at)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, windows array<struct<start:int,size:int>>")
    windows = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows"))

    def shifted(window: Column) -> Column:
        spare = F.floor(F.greatest(window["size"] - WORDS + 1, F.lit(0)) * (1 - SIMILARITY)).cast("int")
        starts = F.sequence(F.greatest(window["start"] - spare, F.lit(0)), F.greatest(window["start"] + spare, F.lit(0)))
        return F.transform(starts, lambda start: F.struct(start.alias("start"), window["size"].alias("size")))

    return windows.select("doc_id", F.array_distinct(F.flatten(F.transform("windows", shifted))).alias("windows"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents with a passage like a benchmark item's ``text``.

    Returns doc_id, item_id, similarity (weighted Jaccard of five-word shingles, at least
    ``similarity``), first_word (from 0) and n_words of the most similar passage; one row
    per document and item, and none for clean documents. Passages have as many words as the
    item, or fewer at a document's end. An item of fewer than five words is one shingle, so
    it is found where it stands word for word; items without words match nothing. Rows that
    share a doc_id count as one document and rows without one are left out; repeated items
    are reported once. Letter case and white space are ignored, and so are other columns.
    """
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct())
    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    windows = small(stored(item_windows(named.select("doc_id", words_of(F.col("text")).alias("words")), items)), F.size("windows"))
    # Only documents with windows are taken apart again.
    placed = named.join(windows, "doc_id").select("doc_id", words_of(F.col("text")).alias("all"), "windows")
    cut = F.transform("windows", lambda w: F.struct(w["start"], w["size"], F.slice("all", w["start"] + 1, w["size"]).alias("words")))
    passages = placed.select("doc_id", F.explode(cut).alias("window")).select("doc_id", "window.*").where(F.size("words") > 0)
    marked = stored(fingerprinted(passages.withColumn("n_words", F.size("words"))))

    known = stored(fingerprinted(items.select("item_id", F.size("words").alias("size"), "words")))
    known = known.withColumnsRenamed({"shingles": "item_shingles", "print": "item_print"})
    probes = F.array(*(F.struct(F.lit(n).alias("block"), block(F.col("item_print"), n).alias("value")) for n in range(BLOCKS)))
    index = known.withColumn("at", F.explode(probes)).withColumn("probe", F.explode(F.array(*map(F.lit, PROBES))))
    value = F.col("at.value").bitwiseXOR(F.col("probe"))
    index = small(stored(index.select("size", "item_print", F.col("at.block").alias("block"), value.alias("value")).distinct()))

    blocks = F.array(*(F.struct(F.lit(n).alias("block"), block(F.col("print"), n).alias("value")) for n in range(BLOCKS)))
    near = marked.withColumn("at", F.explode(blocks)).select("*", "at.*").drop("at").join(index, ["size", "block", "value"])
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair may meet in several blocks; the first of them speaks for it.
    first = F.array_min(F.filter(
        F.array(*(F.when(F.bit_count(block(differ, n)) <= PROBED_BITS, F.lit(n)) for n in range(BLOCKS))), lambda n: n.isNotNull()
    ))
    near = near.where((F.bit_count(differ) <= RADIUS) & (F.col("block") == first))
    near = near.join(small(known, F.size("item_shingles")), ["size", "item_print"])
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    leaks = near.select("doc_id", "item_id", "start", "n_words", alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("first_word"), "best.n_words"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item; rows without a doc_id stay."""
    leaks = small(stored(find_leaks(docs, benchmark).select("doc_id").distinct()))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)

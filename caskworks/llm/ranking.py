"""Rank all documents for many search texts at once.

Search texts share many of their terms. So terms that several texts hold together are mined
first: pairs that stand side by side in two texts or more become sets, pairs of sets become
larger sets, until no pair is shared. The sets form a graph without cycles. For a batch of
documents the score of every set is added up once, from its two halves, and each text only
adds the few sets that are left of it.

A text that has been searched once is not read again: how often it holds which term is
stored on shared storage, and document frequencies and scores are taken from there.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskworks.sources.tables import shared_work_dir

#: Terms of search texts that are searched for together, at most; each further lot of
#: texts reads the documents again.
LOT_TERMS = 100_000
#: Scores of term sets held at once: sets times documents.
SCORES = 1 << 21
#: Candidates gathered before only the best of each search text are kept.
WAITING = 1 << 20

#: Lower-cases A-Z, keeps digits, letters and all bytes outside ASCII; the rest parts terms.
_TERM_BYTES = bytes(ord(c.lower()) if (c := chr(b)).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_sets(texts: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Mine sets of terms that several texts share.

    Returns the sets, each as its two halves, and what is left of every text. Terms are
    numbers below ``n_terms``; set ``i`` has the number ``n_terms + i``.
    """
    texts, halves = [list(text) for text in texts], []
    while True:
        uses = Counter(node for text in texts for node in text)
        for text in texts:
            text.sort(key=lambda node: (-uses[node], node))
        pairs = Counter(pair for text in texts for pair in zip(text, text[1:]))
        if max(pairs.values(), default=0) < 2:
            return halves, texts
        number: dict[tuple[int, int], int] = {}
        for text in texts:
            left, i = [], 0
            while i < len(text):
                count, following = pairs[tuple(text[i : i + 2])], pairs[tuple(text[i + 1 : i + 3])]
                if count > 1 and count >= following:
                    pair = (text[i], text[i + 1])
                    if pair not in number:
                        number[pair] = n_terms + len(halves)
                        halves.append(pair)
                    left.append(number[pair])
                    i += 2
                else:
                    left.append(text[i])
                    i += 1
            text[:] = left


@dataclass
class Plan:
    """Search texts of one lot: their terms, shared sets and what each text adds up."""

    ids: list[int]
    terms: dict[bytes, int]
    halves: list[tuple[int, int]]
    texts: list[list[int]]


def plan_searches(rows: Iterable[tuple[int, bytes]]) -> Plan:
    """Plan a lot of searches from the pairs of item and term in it."""
    number: dict[bytes, int] = {}
    texts: dict[int, list[int]] = {}
    for item, term in sorted(rows):
        texts.setdefault(item, []).append(number.setdefault(term, len(number)))
    halves, left = term_sets(list(texts.values()), len(number))
    return Plan(list(texts), number, halves, left)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: the number of its terms, and those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, found, times = [], [], [], []
            for text in batch.column(1):
                counts = Counter(terms(text.as_py()))
                known = [(vocabulary[term], n) for term, n in counts.items() if term in vocabulary]
                lengths.append(counts.total())
                sizes.append(len(known))
                found.extend([term for term, _ in known])
                times.extend([n for _, n in known])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(column, pa.int32())) for column in (found, times)]
            made = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "times"]
            )
            yield made.filter(pa.array(np.array(lengths) > 0, pa.bool_()))

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


def document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each of ``n_terms`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "n"])

    total = np.zeros(n_terms, np.int64)
    partial = counts.select("terms").mapInArrow(run, "term bigint, n bigint")
    for term, n in partial.groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


class Best:
    """The best documents of each search text among those seen so far."""

    def __init__(self, texts: int, k: int) -> None:
        self.k, self.least = k, np.ones(texts, np.int64)
        self.rows, self.waiting = [np.zeros((3, 0), np.int64)], 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Offer the scores of documents (second axis) for each text (first axis)."""
        text, doc = np.nonzero(scores >= self.least[:, None])
        self.rows.append(np.stack([text, docs[doc], scores[text, doc]]))
        self.waiting += len(text)
        if self.waiting > WAITING:
            self.fold()

    def fold(self) -> np.ndarray:
        text, doc, score = np.concatenate(self.rows, axis=1)
        order = np.lexsort((doc, -score, text))
        text, doc, score = text[order], doc[order], score[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        full = rank == self.k - 1
        self.least[text[full]] = score[full]
        kept = np.stack([text, doc, score])[:, rank < self.k]
        self.rows, self.waiting = [kept], 0
        return kept


def score_documents(counts: DataFrame, plan: Plan, k: int) -> DataFrame:
    """The ``k`` best documents that each task has for every search text of the plan."""
    n_docs, n_all = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = document_frequencies(counts, len(plan.terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    ids, texts = np.array(plan.ids, np.int64), [np.array(text) for text in plan.texts]
    halves, n_terms = plan.halves, len(plan.terms)
    at_once = max(SCORES // (n_terms + len(halves)), 16)

    def scores(lengths: list[int], sizes: np.ndarray, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        share = np.repeat(np.array([50 + 50 * n * n_docs // n_all for n in lengths], np.int64), sizes)
        added = np.zeros((n_terms + len(halves), len(lengths)), np.int64)
        doc = np.repeat(np.arange(len(lengths)), sizes)
        added[found, doc] = weights[found] * (1_000_000_000 * times // (1000 * times + 20 * share))
        for i, (left, right) in enumerate(halves, n_terms):
            np.add(added[left], added[right], out=added[i])
        return np.stack([added[text].sum(axis=0) for text in texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(texts), k)
        for batch in batches:
            for first in range(0, len(batch), at_once):
                docs, lengths, found, times = batch.slice(first, at_once).columns
                sizes = found.value_lengths().to_numpy()
                found, times = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                best.add(docs.to_numpy(), scores(lengths.to_pylist(), sizes, found, times))
        text, doc, score = best.fold()
        yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return counts.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that fit each item's text best.

    Terms are runs of digits, letters and characters outside ASCII, with A-Z lower-cased.
    A term weighs more the fewer documents hold it, counts more the more often a document
    has it, and less in documents that are longer than the average, as in BM25 with whole
    numbers. Returns item_id, rank (from 1), doc_id and score, best first, with equal scores
    by doc_id. Documents that share no weighty term with an item are not ranked for it.

    Null and empty texts have no terms. Rows of items that share an item_id are one item, and
    items without an id are left out, as are documents without one; repeated documents are
    documents of their own. Other columns are ignored.
    """

    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, term) for i, text in zip(*(c.to_pylist() for c in batch.columns)) for term in sorted(set(terms(text)))]
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary()))], ["item_id", "term"])

    spark = docs.sparkSession
    folder = shared_work_dir(spark, "caskworks", "ranking", uuid.uuid4().hex)
    named = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    named.mapInArrow(item_terms, "item_id bigint, term binary").distinct().write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    lots = math.ceil(wanted.count() / LOT_TERMS)
    best = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for lot in range(lots):
        plan = plan_searches(wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot).toLocalIterator())
        if plan.ids:
            term_counts(docs, plan.terms).write.parquet(f"{folder}/counts-{lot}")
            best = best.unionByName(score_documents(spark.read.parquet(f"{folder}/counts-{lot}"), plan, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")

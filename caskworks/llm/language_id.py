"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, with the bytes seen after
each. A byte costs ``log2((n + d) / count)`` bits in the longest context that has seen it,
where ``n`` bytes of ``d`` kinds followed that context; every longer context that has not
adds its escape, ``log2((n + d) / d)``. The statistics are frozen after training, so the
cost of a byte depends on its last four bytes only and is looked up. The language that
codes the whole text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskworks.llm.bytegrams import Lookup, ending_grams, per_text
from caskworks.llm.words import text_slices

#: Bytes of a context and the byte after it.
GRAM = 4
#: Documents of each language that the statistics are taken from, on average at most.
SAMPLE_DOCS = 2000
#: Bits of a byte that no context of a language has seen.
UNSEEN_BITS = 8.0
UNKNOWN = "und"
#: Bits over those of plain bytes that a text in a known language may take.
SLACK_BITS = 64.0


class ContextTrees:
    """Code lengths of bytes under every language's context tree."""

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> None:
        self.languages = languages
        self.levels: list[tuple[Lookup, np.ndarray, np.ndarray]] = []
        kinds = len(languages)
        keys, counted = [], []
        for length in range(GRAM + 1):
            short = grams & np.uint64((1 << 8 * length) - 1)
            contexts = (grams & np.uint64((1 << 8 * (length + 1)) - 1)) >> np.uint64(8)
            found = np.unique(np.concatenate([short, contexts]) if length < GRAM else short)
            table = np.zeros((len(found), kinds))
            np.add.at(table, (np.searchsorted(found, short), language), counts)
            keys.append(found)
            counted.append(table)
        costs = np.full((len(keys[0]), kinds), UNSEEN_BITS)
        for length in range(1, GRAM + 1):
            context = np.searchsorted(keys[length - 1], keys[length] >> np.uint64(8))
            shorter = np.searchsorted(keys[length - 1], keys[length] & np.uint64((1 << 8 * (length - 1)) - 1))
            seen = counted[length]
            after, distinct = np.zeros((2, len(keys[length - 1]), kinds))
            np.add.at(after, context, seen)
            np.add.at(distinct, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(after > 0, np.log2((after + distinct) / distinct), 0.0)
                own = np.log2((after + distinct)[context] / seen)
            self.levels.append((Lookup(keys[length - 1]), *(np.vstack([x, np.zeros(kinds)]).astype(np.float32) for x in (costs, escape))))
            costs = np.where(seen > 0, own, escape[context] + costs[shorter])
        self.levels.append((Lookup(keys[GRAM]), np.vstack([costs, np.zeros(kinds)]).astype(np.float32), np.zeros((0, kinds))))

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language."""
        grams = ending_grams(data, offsets, GRAM)
        lookup, costs, _ = self.levels[GRAM]
        rows = lookup.find(grams)
        total = per_text(costs[rows], offsets)
        left = np.flatnonzero(rows == lookup.missing)
        for length in range(GRAM - 1, -1, -1):
            if not len(left):
                break
            lookup, costs, escape = self.levels[length]
            short = grams[left] & np.uint64((1 << 8 * (length + 1)) - 1)
            rows = lookup.find(short & np.uint64((1 << 8 * length) - 1))
            text = np.searchsorted(offsets, left, "right") - 1
            np.add.at(total, text, escape[lookup.find(short >> np.uint64(8))] + costs[rows])
            left = left[rows == lookup.missing]
        return total


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Context trees from ``text`` and ``lang`` of labelled documents.

    Uses a random sample of about ``sample_docs`` whole documents of each language, chosen
    by the hash of ``doc_id``, so what the driver gets does not grow with the corpus. Rows
    without text or language are left out.
    """
    known = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = known.groupBy("lang").agg((F.lit(sample_docs) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    # One row per language; the driver gets thousands of contexts of each below.
    sample = known.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for _, _, data, offsets in text_slices(texts):
                    grams, counts = np.unique(ending_grams(data, offsets, GRAM), return_counts=True)
                    names = pa.array([lang.as_py()] * len(grams), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    language = np.array([place[lang] for lang in counts["lang"].to_pylist()], np.int64)
    return ContextTrees(languages, counts["gram"].to_numpy().astype(np.uint64), language, counts["n"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the ``keep`` columns, ``lang_pred``, ``score`` (share of the best language in
    the probabilities that the trees give the text) and ``bits_per_byte`` under the best
    tree. Null texts, texts without letters and all texts if nothing was learned are
    ``und`` with score 0 and null bits. Equal code lengths go to the first language in
    alphabetical order. There is one row per input row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    text = F.col("text").cast("string")
    rows = docs.select(*keep, text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    kept = rows.columns[:-2]
    names = [*kept, "lang_pred", "score", "bits_per_byte"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        tags = np.array([*trees.languages, UNKNOWN], object)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(len(kept))):
                part = batch.slice(first, last - first)
                judged = part.column(len(kept) + 1).to_numpy(zero_copy_only=False).astype(bool) & (len(tags) > 1)
                bits = trees.bits(data, offsets) if len(tags) > 1 else np.zeros((last - first, 1))
                best = bits.min(axis=1)
                score = np.where(judged, 1 / np.exp2(np.maximum(best[:, None] - bits, -1000)).sum(axis=1), 0.0)
                rate = pa.array(best / np.maximum(np.diff(offsets), 1), mask=~judged)
                tag = tags[np.where(judged, bits.argmin(axis=1), len(tags) - 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(tag, pa.string()), pa.array(score), rate], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    return rows.mapInArrow(run, ", ".join(filter(None, [kinds, "lang_pred string, score double, bits_per_byte double"])))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: every fourth by the checksum of its id."""
    remainder = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4
    return F.coalesce(remainder == 2, F.lit(False))


def predict_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Train on the documents that are not held out and predict the language of all."""
    trees = train(docs.where(~held_out()), sample_docs)
    found = identify(docs, trees)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def keep_known_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The documents in a language that the labelled ones teach, with it as ``lang`` where that is null.

    Rejected are texts without letters, null ones too, and texts that even the best tree
    codes worse than plain bytes, by more than SLACK_BITS.
    """
    packed = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = identify(packed, train(docs, sample_docs), ("row",))
    excess = (F.col("bits_per_byte") - UNSEEN_BITS) * F.octet_length("row.text")
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (excess <= SLACK_BITS))
    fields = {name: F.col("row").getField(name) for name in docs.columns}
    fields["lang"] = F.coalesce(fields["lang"], "lang_pred")
    return kept.select(*(field.alias(name) for name, field in fields.items()))

"""Group spelling variants: words of a corpus that differ in one letter.

For every position and letter, a bit set tells which words have that letter there. A word is
compared with all others at once: letter by letter, one bit set keeps the words that agree so
far, and two more those with one error, a replaced letter or a missing one. The set for a
missing letter is read one position further back. Words of different length are compared
from the longer one, which finds each pair once.

Two words with one error agree in their first half or in the rest. So words are dealt into
buckets by their halves and compared inside buckets only, and the work grows with the
vocabulary, not with its square.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskworks.sources.tables import ensure_checkpoint_dir

#: Letters of all words of a bucket, about; the halves of more words are split further.
BUCKET_LETTERS = 1 << 16
#: 64-bit parts of bit sets that are worked on at once.
PARTS = 1 << 15

#: Latin-1 bytes of A-Z lower-cased, of other letters from U+00C0 on, and blanks for the rest.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z lower-cased; none for null."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, letters: int = 6, uses: int = 5) -> DataFrame:
    """Words of at least so many letters that occur so often, as ``word`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
            words = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= letters]
            columns = zip(*words) if words else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()))], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= uses)


def _buckets(words: DataFrame) -> DataFrame:
    """Deal words into buckets in which all pairs with one error meet.

    A pair belongs to the length of its longer word, so a word has places with its own length
    and with the next. Its halves there are the first ``length div 2`` letters and the rest.
    ``here`` marks the one bucket of a divided half in which others find the word.
    """
    length = F.char_length("word")
    places = F.explode(F.array(*(F.struct((length + i).alias("length"), F.lit(s).alias("front")) for i in (0, 1) for s in (True, False))))
    dealt = words.select("word", "n", places.alias("place")).select("word", "n", "place.*")
    half = F.floor(F.col("length") / 2).cast("int")
    front = F.substr("word", F.lit(1), half)
    dealt = dealt.withColumn("half", F.when(F.col("front"), front).otherwise(F.right("word", F.col("length") - half)))
    halves = dealt.groupBy("length", "front", "half").agg(F.sum("length").alias("letters"))
    totals = halves.groupBy("length", "front").agg(F.ceil(F.sum("letters") / BUCKET_LETTERS).alias("buckets"))
    large = halves.where(F.col("letters") > BUCKET_LETTERS)
    large = large.select("length", "front", "half", F.ceil(F.col("letters") / BUCKET_LETTERS).alias("parts"))
    dealt = dealt.join(totals, ["length", "front"]).join(large, ["length", "front", "half"], "left")
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.select(
        "length",
        "front",
        F.pmod(F.xxhash64("half") + F.col("part"), F.col("buckets")).alias("bucket"),
        "word",
        "n",
        (F.pmod(F.xxhash64("word"), parts) == F.col("part")).alias("here"),
    )


class LetterIndex:
    """For each position and letter, the set of words with that letter there."""

    def __init__(self, letters: np.ndarray) -> None:
        n, length = letters.shape
        codes = np.arange(length) * 256 + letters
        self.codes, place = np.unique(codes, return_inverse=True)
        # The last row is the empty set, for letters that no word has at a position.
        held = np.zeros((len(self.codes) + 1, -(-n // 64) * 64), bool)
        held[place.reshape(n, length), np.arange(n)[:, None]] = True
        self.sets = np.packbits(held, axis=1, bitorder="little").view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """The words with each of these letters at a position."""
        code = position * 256 + letters
        row = np.searchsorted(self.codes, code)
        known = self.codes[np.minimum(row, len(self.codes) - 1)] == code
        return self.sets[np.where(known, row, len(self.codes))]


def near_words(words: np.ndarray, index: LetterIndex, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word of full length and an indexed word with exactly one error.

    ``full`` is the set of indexed words of full length; the others are one letter shorter.
    """
    same = np.full((len(words), len(full)), ~np.uint64(0))
    replaced, missing, before = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
    for position in range(words.shape[1]):
        letters = words[:, position].astype(np.int64)
        agree = index.having(position, letters)
        if position:
            before = index.having(position - 1, letters)
        replaced, missing = (replaced & agree) | (same & ~agree), (missing & before) | same
        same &= agree
    found = (replaced & full) | (missing & ~full)
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter replaced, missing or added.

    Returns word, near and near_n, with each pair in both directions.
    """

    def search(key: tuple, table: pa.Table) -> pa.Table:
        length, front = key[0].as_py(), key[1].as_py()
        texts = table.column("word").to_pylist()
        letters = np.frombuffer("".join(t.ljust(length, "\0") for t in texts).encode("latin-1"), np.uint8).reshape(-1, length)
        is_full = letters[:, -1] > 0
        here, asked = np.flatnonzero(table.column("here").to_numpy()), np.flatnonzero(is_full)
        pairs = [np.zeros((2, 0), np.int64)]
        if len(here):
            index = LetterIndex(letters[here])
            bits = np.zeros(index.sets.shape[1] * 64, bool)
            bits[: len(here)] = is_full[here]
            full = np.packbits(bits, bitorder="little").view(np.uint64)
            step = max(PARTS // len(full), 1)
            for first in range(0, len(asked), step):
                rows = asked[first : first + step]
                a, b = near_words(letters[rows], index, full)
                real = b < len(here)
                a, b = rows[a[real]], here[b[real]]
                # Pairs with equal first halves are found there, others by the rest.
                alike = (letters[a, : length // 2] == letters[b, : length // 2]).all(axis=1)
                a, b = a[alike == front], b[alike == front]
                shorter = ~is_full[b]
                pairs += [np.stack([a, b]), np.stack([b[shorter], a[shorter]])]
        a, b = np.concatenate(pairs, axis=1)
        found = table.select(["word", "n"])
        near = found.take(pa.array(b))
        return pa.table({"word": found.column("word").take(pa.array(a)), "near": near.column("word"), "near_n": near.column("n")})

    buckets = _buckets(words)
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = buckets.repartition(tasks, "length", "front", "bucket").groupBy("length", "front", "bucket")
    return dealt.applyInArrow(search, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last; each round doubles the steps taken."""
    forms = roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, letters: int = 6, uses: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of a documents table by their usual spelling.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, that
    has at least ``letters`` letters and occurs at least ``uses`` times. Words are near if
    they differ by one letter. A word's form is its most frequent near word (the first in
    code-point order of several), if that is at least ``ratio`` times as frequent.

    Returns word, form, root (the end of the chain of forms; the word itself without one), n,
    n_near (number of near words) and form_n. Null texts have no words, repeated rows all
    count, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, letters, uses).checkpoint()
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    known = words.join(near, "word", "left")
    usual = -F.col("best.less") >= F.col("n") * ratio
    known = known.select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

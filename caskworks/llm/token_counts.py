"""Token counts per document, without building token ids.

Texts repeat their pre-tokens, and a pre-token always splits into the same pieces. So every
batch of documents lists its distinct pre-tokens and how often each document has them, and
this is stored. The lists are dealt by pre-token, and the pieces of each are counted once where
it arrives. The counts go back to the batch that sent the pre-token and are joined to the
frequencies there. A task therefore holds the sums of one batch of documents at a time, and
what is moved grows in line with the texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskworks.llm.packing import numbers, planes
from caskworks.llm.pretokens import pretokens
from caskworks.sources.tables import shared_work_dir

#: Pre-tokens whose counts a task remembers.
MEMO_SIZE = 500_000
#: Groups of pre-tokens for each shuffle partition of the session.
GROUPS = 4
#: Parts pre-tokens in a list; no text in UTF-8 has this byte.
MARK = b"\xff"
#: Columns of the stored frequencies.
STORED = {
    "batch": pa.int64(),
    "pieces": pa.list_(pa.struct({"group": pa.int32(), "list": pa.binary()})),
    "rows": pa.list_(pa.struct({"doc_id": pa.int64(), "n_bytes": pa.int64(), "held": pa.int32()})),
    "steps": pa.binary(),
    "times": pa.binary(),
}
SCHEMA = (
    "batch bigint, pieces array<struct<group: int, list: binary>>, "
    "rows array<struct<doc_id: bigint, n_bytes: bigint, held: int>>, steps binary, times binary"
)


@functools.lru_cache(1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def check_definition(definition: str) -> list[str]:
    """The special strings of a byte-level tokenizer; other kinds are refused."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    flags = [key for token in parts["added_tokens"] for key in ("single_word", "lstrip", "rstrip") if token[key]]
    if parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or flags:
        raise ValueError("only byte-level tokenizers without normalizer, added space and stripping specials are supported")
    return [token["content"] for token in parts["added_tokens"]]


def _splitter(specials: list[str]) -> Callable[[str], list[str]]:
    """Pre-tokens of a text, each special string being one of its own."""
    if not specials:
        return pretokens
    found = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")

    def split(text: str) -> list[str]:
        if not found.search(text):
            return pretokens(text)
        parts = found.split(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else pretokens(part))]

    return split


def pretoken_frequencies(docs: DataFrame, specials: list[str], groups: int) -> DataFrame:
    """One row per batch of documents: how often each document has which pre-token.

    The batch's distinct pre-tokens are numbered in the order of their groups, which follow
    from their hashes. ``pieces`` has a struct for each group present, with its pre-tokens
    parted by MARK. ``rows`` are the documents' doc_id and n_bytes and how many pre-tokens each
    has; ``steps`` between the numbers of these pre-tokens and their ``times`` are packed.
    """
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), size.alias("n_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(specials)
        first = TaskContext.get().partitionId() << 32
        for batch_number, batch in enumerate(batches, first):
            number: dict[str, int] = {}
            codes, times, sizes = [], [], []
            for text in batch.column(1):
                counts = Counter(split(text.as_py() or ""))
                codes.extend([number.setdefault(piece, len(number)) for piece in counts])
                times.extend(counts.values())
                sizes.append(len(counts))
            pieces = [piece.encode() for piece in number]
            group = np.fromiter(map(zlib.crc32, pieces), np.int64, len(pieces)) % groups
            order = np.argsort(group, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            present, starts = np.unique(group[order], return_index=True)
            cuts = [*starts.tolist(), len(order)]
            lists = [
                {"group": int(g), "list": MARK.join([pieces[i] for i in order[a:b]])} for g, a, b in zip(present, cuts, cuts[1:])
            ]
            documents = [
                {"doc_id": i, "n_bytes": n, "held": held}
                for i, n, held in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), sizes)
            ]
            # Steps from one number to the next, in order within a document, compress well.
            codes = place[np.array(codes, np.int64)]
            order = np.lexsort((codes, np.repeat(np.arange(len(sizes)), sizes)))
            steps = np.diff(codes[order], prepend=np.int32(0))
            columns = [[batch_number], [lists], [documents], [planes(steps)], [planes(np.array(times, np.int32)[order])]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, STORED.values())], list(STORED))

    return rows.mapInArrow(run, SCHEMA)


def count_pieces(frequencies: DataFrame, definition: str) -> DataFrame:
    """For each batch and group, the number of tokens of every pre-token, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        known: dict[bytes, int] = {}
        for batch in batches:
            counts = []
            for pieces in batch.column(2).to_pylist():
                pieces = pieces.split(MARK)
                if len(known) > MEMO_SIZE:
                    known.clear()
                new = [piece for piece in pieces if piece not in known]
                coded = tokenizer.encode_batch_fast([piece.decode() for piece in new], add_special_tokens=False)
                known.update(zip(new, map(len, coded)))
                counts.append(planes(np.fromiter(map(known.__getitem__, pieces), np.int32, len(pieces))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.binary())], ["batch", "group", "counts"])

    lists = frequencies.select("batch", F.explode("pieces").alias("piece")).select("batch", "piece.*")
    return lists.repartition("group").mapInArrow(run, "batch bigint, group int, counts binary")


def summed(frequencies: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the counts of each batch to its frequencies: doc_id, n_bytes and n_tokens."""
    stored = frequencies.select("batch", F.lit(None).cast("int").alias("group"), F.lit(None).cast("binary").alias("counts"), "rows", "steps", "times")
    # The counts of a batch, by group, come before what they are joined to.
    together = counts.unionByName(stored, allowMissingColumns=True).repartition("batch")
    together = together.sortWithinPartitions("batch", F.col("group").asc_nulls_last())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int32)]
        for batch in batches:
            for _, group, counts, documents, steps, times in zip(*batch.columns):
                if group.is_valid:
                    waiting.append(numbers(counts.as_py(), np.int32))
                    continue
                pieces = np.concatenate(waiting).astype(np.int64)
                waiting = waiting[:1]
                ids, sizes, held = documents.values.flatten()
                tokens = pieces[np.cumsum(numbers(steps.as_py(), np.int32))] * numbers(times.as_py(), np.int32)
                ends = np.cumsum(held.to_numpy())
                sums = np.concatenate([[0], np.cumsum(tokens)])
                total = sums[ends] - sums[ends - held.to_numpy()]
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(total, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return together.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Counts are those of the ``tokenizers`` library for the given definition, without begin
    and end tokens; a special string inside a text is one token, as by its default. Null and
    empty texts have none. Rows that share a doc_id, null included, are parts of one document:
    their counts are added up. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    specials = check_definition(definition)
    spark = docs.sparkSession
    groups = GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_work_dir(spark, "caskworks", "token_counts", uuid.uuid4().hex)
    pretoken_frequencies(docs, specials, groups).write.option("compression", "zstd").parquet(folder)
    frequencies = spark.read.parquet(folder)
    parts = summed(frequencies, count_pieces(frequencies, definition))
    totals = parts.groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    return totals.withColumn("over_limit", F.col("n_tokens") > limit)

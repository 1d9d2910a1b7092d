"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one base64 token and its rank a line, lower ranks merging
first. Bytes are mapped to Latin-1 characters so that an Aho-Corasick automaton finds the
longest token starting at each byte. The encoder takes these longest tokens left to right
and steps back where two neighbours could not stand next to each other after the merges.
Whether they can is worked out once per pair and remembered; as a token sequence is the
merge result exactly if all its neighbours are compatible, this gives the ids that merging
by rank gives, in time linear in the length of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskworks.llm.pretokens import pretokens

#: Entries of each memo; a full memo starts anew.
MEMO_SIZE = 250_000
#: Longer pre-tokens are encoded each time they occur.
MEMO_PIECE = 64
#: Rows in each Arrow batch that the tasks return.
OUT_ROWS = 500


class Memo(dict):
    """Packed ids of pre-tokens; a new one is encoded and, if short, remembered."""

    def __init__(self, encode_piece: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece), "<u4").tobytes()
        if len(piece) <= MEMO_PIECE:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes text to token ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.halves: dict[int, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.pieces = Memo(self.encode_piece)

    def merge(self, data: bytes, parts_left: int = 1) -> list[int]:
        """Ids of ``data`` by merging the adjacent pair of lowest rank, leftmost first.

        Stops early once only ``parts_left`` tokens are left.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            joined = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not joined:
                break
            rank, i = min(joined)
            parts[i : i + 2] = [self.tokens[rank]]
        return [self.ranks[part] for part in parts]

    def split(self, token: int) -> list[int]:
        """The two tokens whose merge makes this one; a single byte stays whole."""
        if token not in self.halves:
            self.halves[token] = self.merge(self.tokens[token], 2)
        return self.halves[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging can leave these two tokens side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MEMO_SIZE:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges beside the boundary, latest first, and look for one across it.

        At each moment two tokens touch at the boundary. They merge across it if their
        union ranks below the merges that take them away from it; on equal ranks the
        merge further left comes first.
        """
        left_until = right_until = float("inf")
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_until and across <= right_until:
                return False
            left_parts, right_parts = self.split(left), self.split(right)
            if len(left_parts) > 1 and (left > right or len(right_parts) == 1):
                left_until, left = left, left_parts[1]
            elif len(right_parts) > 1:
                right_until, right = right, right_parts[0]
            else:
                return True

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        found = self.shorter.get(token, 0)
        if found == 0:
            data = self.tokens[token]
            prefixes = (data[:length] for length in range(len(data) - 1, 0, -1))
            found = self.shorter[token] = next((self.ranks[x] for x in prefixes if x in self.ranks), None)
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token."""
        data = piece.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        lengths, pairs = self.lengths, self.pairs
        start_token: list[int] = [0] * len(data)
        for end, token in self.longest.iter(data.decode("latin-1")):
            start_token[end + 1 - lengths[token]] = token
        start_token.append(0)
        dead = bytearray(len(data) + 1)
        out: list[int] = []
        at, token, last = 0, start_token[0], None
        while at < len(data):
            end = at + lengths[token]
            if not dead[end]:
                fits = last is None or pairs.get((last, token))
                if fits or fits is None and self.compatible(last, token):
                    out.append(token)
                    at, last, token = end, token, start_token[end]
                    continue
            fewer = self.next_shorter(token)
            while fewer is None:
                dead[at] = 1
                token = out.pop()
                last = out[-1] if out else None
                at -= lengths[token]
                fewer = self.next_shorter(token)
            token = fewer
        return out

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null."""
        return b"".join(map(self.pieces.__getitem__, pretokens(text))) if text else b""

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ids stand for; these are the text in UTF-8."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_codecs: dict[int, BytePairCodec] = {}


def _codec(ranks) -> BytePairCodec:
    """The codec of a broadcast rank file, built once in each worker process."""
    if ranks.value[0] not in _codecs:
        _codecs.clear()
        _codecs[ranks.value[0]] = BytePairCodec(ranks.value[1])
    return _codecs[ranks.value[0]]


def share_ranks(spark: SparkSession, rank_path: str):
    """Broadcast a rank file, whose size is that of the vocabulary and not of the corpus."""
    with open(rank_path, "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast((hash(content), content))


def encode(docs: DataFrame, rank_path: str, keep: tuple[str, ...] = ("doc_id",), with_decoded: bool = False) -> DataFrame:
    """Encode the ``text`` of every row; each match of the split pattern is encoded separately.

    Returns the ``keep`` columns as they are, ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and, if asked for, ``decoded``: the bytes that decoding these
    ids gives back, to prove the round trip in the same pass. There is one row per input
    row, repeated rows included. Null and empty texts have no ids. Special-token strings in
    a text are ordinary text. Other columns are left out.
    """
    ranks = share_ranks(docs.sparkSession, rank_path)
    rows = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    kept = rows.schema.fields[:-1]
    fields = [*kept, T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    if with_decoded:
        fields.append(T.StructField("decoded", T.BinaryType()))
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, OUT_ROWS):
                part = batch.slice(first, OUT_ROWS)
                ids = [codec.encode(text.as_py()) for text in part.column(len(kept))]
                new = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                if with_decoded:
                    new.append(pa.array(map(codec.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], names)

    return rows.mapInArrow(run, T.StructType(fields))


def decode(encoded: DataFrame, rank_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Turn packed ``ids`` back into ``text``; null ids give an empty text.

    Ids cut inside a character leave bytes that are no UTF-8; these become U+FFFD.
    """
    ranks = share_ranks(encoded.sparkSession, rank_path)
    rows = encoded.select(*keep, F.col("ids").alias("_ids"))
    kept = rows.schema.fields[:-1]
    fields = [*kept, T.StructField("text", T.StringType())]
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, OUT_ROWS):
                part = batch.slice(first, OUT_ROWS)
                texts = [codec.decode(ids.as_py()).decode(errors="replace") for ids in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(texts, pa.string())], names)

    return rows.mapInArrow(run, T.StructType(fields))


def encoding_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes of every document."""
    coded = encode(docs, rank_path, with_decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Encoding, decoding and token counts against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from caskworks.llm.bpe import BytePairCodec, decode, encode
from caskworks.llm.pretokens import PATTERN
from caskworks.llm.token_counts import token_counts
from tests.llm.rows import documents, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "\n\n  x", "Straße 12, l'été!", "漢字 and emoji 😀👍", "a" * 5000, "ab " * 3000, "\x00\t<|endoftext|> <|endoftext|>x",
    "ſt ՘ ا 1²³ it's", words(1, 300), words(1, 300),
]


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return BytePairCodec(file.read())


def test_ids_are_those_of_the_library(codec):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(3)
    parts = ["a", "th", "  ", "\n", " ", "é", "ß", "1", "!!", "漢", "😀", "ing", "'s", "\x00", "ا", "Հ", "ʼ"]
    made = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(3000)]
    for text in [*filter(None, TEXTS), *made]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_neighbours_are_compatible_exactly_if_merging_keeps_them(codec):
    pick, tokens = random.Random(4), list(codec.tokens)
    for _ in range(5000):
        pair = pick.choices(tokens[:5000], k=2)
        if all(codec.merge(codec.tokens[token]) == [token] for token in pair):
            assert codec.stay_apart(*pair) == (codec.merge(b"".join(map(codec.tokens.get, pair))) == pair)


def test_round_trip(spark):
    docs = documents(spark, TEXTS)
    coded = encode(docs, RANKS)
    texts = {row.doc_id: row.text for row in decode(coded, RANKS).collect()}
    assert texts == {i: text or "" for i, text in enumerate(TEXTS)}
    assert all(len(row.ids) == 4 * row.n_tokens for row in coded.collect())
    assert encode(docs.limit(0), RANKS).count() == 0


def test_counts_are_those_of_the_library(spark):
    library = Tokenizer.from_file(DEFINITION)
    found = {row.doc_id: row for row in token_counts(documents(spark, TEXTS), DEFINITION).collect()}
    for i, text in enumerate(TEXTS):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), count, count > 1024)


def test_rows_that_share_an_id_add_up(spark):
    docs = documents(spark, [(7, "one two"), (7, "one two"), (None, "x"), (None, None)])
    found = {row.doc_id: row.n_bytes for row in token_counts(docs, DEFINITION).collect()}
    assert found == {7: 14, None: 1}
    assert token_counts(docs.limit(0), DEFINITION).count() == 0

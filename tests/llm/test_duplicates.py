"""Near duplicates, repeated passages and benchmark items against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from caskworks.llm import repeats
from caskworks.llm.components import components
from caskworks.llm.decontaminate import find_leaks, without_leaks
from caskworks.llm.repeats import cut_repeats, remove_repeats
from caskworks.llm.simhash import close_pairs, near_duplicates, one_of_each_group
from tests.llm.rows import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_follow_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (100, 101), (7, 7), (200, 201), (201, 200)]
    found = {row.node: row.component for row in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99, 101: 99, 201: 200}


def test_long_lists_lose_no_pair():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**63, 1, np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (3000, 3)).astype(np.uint64)
    prints = np.unique(base ^ np.bitwise_xor.reduce(flips, axis=1))
    found = {tuple(sorted(pair)) for a, b in close_pairs(np.zeros(len(prints), np.int64), prints, 3) for pair in zip(a.tolist(), b.tolist())}
    near = {(int(i), int(j)) for j in range(len(prints)) for i in np.flatnonzero(np.bitwise_count(prints[:j] ^ prints[j]) <= 3)}
    assert len(prints) > 2048 and found == near


def fingerprint(text):
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    long = words(1, 900)
    texts = [long, long + " end", long.upper(), None, "", " \n", "one", "one two", "Ünï cödé Ä", words(2, 50), words(2, 50), long.replace(" ", "\t", 5)]
    found = {row.doc_id: row for row in near_duplicates(documents(spark, texts)).collect()}
    prints = {i: fingerprint(text) for i, text in enumerate(texts)}
    assert {i: int(row.fingerprint, 16) for i, row in found.items()} == prints
    for i, row in found.items():
        assert row.component_id == min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)


def test_one_document_of_each_group_stays(spark):
    text = words(5, 40)
    docs = documents(spark, [(3, text), (3, text), (4, text), (None, text), (5, "other words"), (6, None)])
    docs = docs.selectExpr("*", "doc_id AS first", "doc_id AS row")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("first <> doc_id OR row <> doc_id").count() == 0
    assert sorted(row.doc_id or -1 for row in kept.collect()) == [-1, 3, 5, 6]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_copies_of_a_common_text_each_get_one_row(spark):
    texts = [words(7, 30)] * 300 + [words(100 + i, 30) for i in range(40)]
    found = near_duplicates(documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in found) == list(range(340))
    assert all(row.component_id == (0 if row.doc_id < 300 else row.doc_id) for row in found)


def without(texts, window):
    seen, kept = set(), []
    for text in texts:
        found = WORD.findall(text or "")
        gone = [False] * len(found)
        for i in range(len(found) - window + 1):
            run = tuple(found[i : i + window])
            gone[i : i + window] = [True] * window if run in seen else gone[i : i + window]
            seen.add(run)
        kept.append(" ".join(word for word, cut in zip(found, gone) if not cut))
    return kept


def test_repeated_passages_are_cut(spark):
    shared = words(9, 60)
    texts = [
        words(1, 30) + " " + shared, shared, shared + "\n" + words(2, 10), None, "", "  lead " + words(3, 25) + " \n tail ",
        "ha " * 100, words(4, 19), words(4, 19), words(4, 20), words(4, 20) + " é", shared.upper(),
    ]
    found = {row.doc_id: row for row in remove_repeats(documents(spark, texts), layout=False).collect()}
    assert [found[i].kept_text for i in range(len(texts))] == without(texts, 20)
    assert all(found[i].n_words - found[i].n_removed == len(WORD.findall(found[i].kept_text)) for i in found)


@pytest.mark.parametrize("window, group_suffixes", [(1, 1 << 19), (3, 40), (8, 1), (20, 300)])
def test_repeats_in_random_texts(spark, window, group_suffixes):
    pick = random.Random(window)
    passages = [pick.choices("abcd", k=pick.randint(1, 60)) for _ in range(12)]
    texts = [" ".join(sum(pick.choices(passages, k=pick.randint(0, 5)), pick.choices(["a", "é", "bb"], k=n % 9))) for n in range(150)]
    found = remove_repeats(documents(spark, texts), window, layout=False, group_suffixes=group_suffixes).collect()
    assert [row.kept_text for row in sorted(found, key=lambda row: row.doc_id)] == without(texts, window)


def test_words_decide_where_codes_agree(monkeypatch):
    pick = np.random.default_rng(3)
    text = pick.integers(97, 99, 400).astype(np.uint8)
    column = repeats.word_column(text, np.ones(400, np.int64))
    start = np.arange(394)
    docs, place = start // 100, (start % 100).astype(np.int32)
    seen, expected = set(), []
    for i in start:
        expected.append(bytes(text[i : i + 7]) in seen)
        seen.add(bytes(text[i : i + 7]))
    monkeypatch.setattr(repeats, "run_codes", lambda codes, length: np.zeros(len(codes) - length + 1, np.uint64))
    assert repeats.later_copies(column, start, docs, place, 7).tolist() == expected


def test_cut_texts_keep_layout_and_columns(spark):
    shared = words(9, 25)
    docs = documents(spark, [(1, "a\n\n b  c"), (2, shared), (3, f"x\n{shared}\n y"), (None, shared), (2, shared)])
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in cut.collect()) == [(0, shared), (1, "a\n\n b  c"), (2, shared), (2, shared), (3, "x\ny")]
    assert cut_repeats(docs.limit(0)).count() == 0


def test_benchmark_items_are_found(spark):
    item, other = words(11, 40), words(12, 30)
    near = item.split()
    near[20] = "changed"
    texts = [
        words(1, 50) + " " + item.upper() + " " + words(2, 50), item, None, "", " ".join(near[:36]), words(3, 200),
        item + "\n" + other, " ".join(item.split()[:15]), words(4, 3000) + " " + " ".join(near), words(13, 3),
    ]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, words(13, 3)), (1, item)], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {(row.doc_id, row.item_id): row for row in find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (6, 1), (6, 2), (9, 5)} | {key for key in [(4, 1), (8, 1)] if key in found}
    assert found[0, 1].first_word == 50 and found[0, 1].similarity == 1
    runs = [set(" ".join(x[i : i + 5]) for i in range(len(x) - 4)) for x in (item.split(), near)]
    alike = len(runs[0] & runs[1]) / len(runs[0] | runs[1])
    assert ((8, 1) in found) == (alike >= 0.8)
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == set(range(len(texts))) - {doc for doc, _ in found}
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def weighted_runs(words):
    return Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def test_leaks_equal_brute_force_over_all_windows(spark):
    pick = random.Random(9)
    items = [words(100 + i, n).split() for i, n in enumerate([40, 33, 25, 12, 6, 5, 4, 2, 1, 60])]
    items += [(["ab", "cd"] * 20), ["ab"] * 30]  # repeated shingles
    texts = []
    for n in range(260):
        passage = list(pick.choice(items))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            at = pick.randrange(len(passage) + 1)
            passage[at : at + pick.choice([0, 1, 2])] = words(n, pick.choice([0, 1, 2])).split()
        passage = passage[pick.choice([0, 0, 3]) :][: pick.choice([99, 99, len(passage) - 3])]
        after = pick.choice([0, 0, 1, 2, 30])
        texts.append(" ".join(words(n, pick.choice([0, 2, 50])).split() + passage + words(500 + n, after).split()))
    expected = {}
    for doc, text in enumerate(texts):
        found = text.split()
        for item, wanted in enumerate(items):
            runs = weighted_runs(wanted)
            for start in range(len(found)):
                window = weighted_runs(found[start : start + len(wanted)])
                shared = (runs & window).total()
                alike = shared / (runs.total() + window.total() - shared)
                if alike >= 0.8 and alike > expected.get((doc, item), (0, 0))[0]:
                    expected[doc, item] = alike, start
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    got = {(row.doc_id, row.item_id): (row.similarity, row.first_word) for row in find_leaks(documents(spark, texts), table).collect()}
    assert len(expected) > 100 and {item for _, item in expected} == set(range(len(items)))
    assert got == expected

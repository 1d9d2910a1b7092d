"""Ranked search for many texts at once."""

import math
import re
from collections import Counter

from caskworks.llm import ranking
from caskworks.llm.ranking import plan_searches, rank_documents, term_sets
from tests.llm.rows import documents, words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def term_list(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def brute_force(texts, items, k):
    docs = {i: counts for i, text in texts if (counts := Counter(term_list(text)))}
    total, held = sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    result = {}
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) for t in set(term_list(text))}
        scores = []
        for i, counts in docs.items():
            m = 50 + 50 * counts.total() * len(docs) // total
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in weight.items())
            scores.append((-score, i))
        result |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return result


def found(df):
    rows = df.collect()
    result = {(row.item_id, row.rank): (row.doc_id, row.score) for row in rows}
    assert len(result) == len(rows)
    return result


def corpus():
    texts = [words(i % 40, 30) + " " + words(i, 20 + i) for i in range(120)]
    texts += [None, "", "...", "ÀB été 12;ÀB\x00À", "ab " * 50_000, words(3, 30), words(3, 30)]
    items = [(i, words(i % 7, 12).upper() + ", " + words(i, 3)) for i in range(20)]
    return texts, items + [(50, None), (51, "!"), (52, "ÀB été"), (53, words(3, 30)), (54, words(3, 30))]


def test_ranks_equal_brute_force(spark):
    texts, items = corpus()
    table = spark.createDataFrame([(*item, "x") for item in items] + [(None, "ab", "x")], "item_id bigint, text string, doc_id string")
    docs = documents(spark, texts).unionByName(documents(spark, [(None, "never ranked")]))
    assert found(rank_documents(docs, table, k=9)) == brute_force(list(enumerate(texts)), items, 9)
    assert rank_documents(docs.limit(0), table).count() == rank_documents(docs, table.limit(0)).count() == 0


def test_lots_of_texts_give_the_same_ranks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LOT_TERMS", 100)
    texts, items = corpus()
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert found(rank_documents(documents(spark, texts), table, k=5)) == brute_force(list(enumerate(texts)), items, 5)


def test_shared_terms_are_added_up_once():
    def held(node):
        return {node} if node < 9 else held(halves[node - 9][0]) | held(halves[node - 9][1])

    texts = [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 3, 4, 5], [6], [7, 8, 2, 3, 4]]
    halves, left = term_sets(texts, 9)
    for text, nodes in zip(texts, left):
        assert sorted(term for node in nodes for term in held(node)) == sorted(text)
    assert left[0] == left[1] and len(left[0]) == 1
    assert {2, 3, 4} in map(held, range(9, 9 + len(halves)))
    assert len(halves) + sum(len(nodes) - 1 for nodes in left) < sum(len(text) - 1 for text in texts)


def test_repeated_items_share_one_plan():
    plan = plan_searches([(i, term) for i in range(3) for term in (b"a", b"b", b"c")])
    assert plan.texts[0] == plan.texts[1] == plan.texts[2] and len(plan.halves) == 2

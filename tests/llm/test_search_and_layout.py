"""Top-k search, languages, archives, shards and URL rules."""

import base64
import hashlib
import math
import random
import string
import uuid
from collections import Counter

import numpy as np
import pytest

from caskworks.llm.language_id import identify, keep_known_languages, predict_languages, train
from caskworks.llm.mtree import top_products
from caskworks.llm.sharding import even_topology, shard_documents
from caskworks.llm.url_filter import filter_urls
from caskworks.llm.warc import read_archive, write_archive
from caskworks.sources.tables import shared_work_dir
from tests.llm.rows import DOCS, documents, words


def test_largest_products_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = [pick.normal(size=8).tolist() for _ in range(600)]
    vectors[40:300] = [vectors[0]] * 260  # copies, so that ties decide
    rows = [(i, vector, "x") for i, vector in enumerate(vectors)]
    rows += [(1000, None, "x"), (1020, [1.0] * 7 + [None], "x"), (1040, [math.nan] * 8, "x"), (1060, [math.inf] * 8, "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell string")
    found = {}
    for row in top_products(table, k=5).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    whole = np.floor(64 * np.array(vectors)).astype(np.int64)
    assert set(found) == set(range(0, 600, 20))
    for query in found:
        scores = whole @ whole[query]
        best = sorted((-int(score), i) for i, score in enumerate(scores) if i != query)[:5]
        assert found[query] == {rank: (i, -score) for rank, (score, i) in enumerate(best, 1)}
    few = {(row.query_id, row.vec_id) for row in top_products(table.where("vec_id < 3")).collect()}
    assert few == {(0, 1), (0, 2)}
    assert top_products(table.limit(0)).count() == 0


def test_rows_stored_repeatedly_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [9.0, 0.0])] * 30 + [(i, [float(10 - i), 1.0]) for i in range(2, 9)]
    found = top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), k=5).collect()
    assert sorted((row.rank, row.vec_id) for row in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_vectors_of_every_length_and_size_are_searched(spark):
    pick = np.random.default_rng(3)
    vectors = [pick.normal(size=8 if i % 3 else 4) * (2.0**23 if i % 5 == 0 else 1) for i in range(90)]
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {(row.query_id, row.rank): (row.vec_id, row.score) for row in top_products(table, k=5, every=10).collect()}
    whole = [[math.floor(64 * x) for x in vector] for vector in vectors]
    for query in range(0, 90, 10):
        scores = {i: sum(a * b for a, b in zip(whole[query], other)) for i, other in enumerate(whole) if i != query and len(other) == len(whole[query])}
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert [found[query, rank] for rank in range(1, 6)] == best
    with pytest.raises(Exception, match="vector 7 is too long"):
        top_products(spark.createDataFrame([(7, [1e9])], "vec_id bigint, embedding array<double>"))


def test_languages_are_told_apart_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.95 * len(found)


def test_code_lengths_follow_the_context_trees(spark):
    rows = [(1, "abab", "x", None, None), (2, "acac", "y", None, None), (3, None, "z", None, None), (4, "q", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    trees = train(docs)
    found = {row.doc_id: row for row in identify(docs, trees).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["x", "y", "und"]
    # At its start a text of x always has an "a", one kind of byte: half of the chance is kept for others.
    assert math.isclose(trees.bits(np.frombuffer(b"a", np.uint8), np.array([0, 1]))[0, 0], 1.0, abs_tol=1e-5)
    assert identify(docs, train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_texts_without_a_known_language_are_rejected(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    odd = spark.createDataFrame([(-1, None, "en", "s", 0), (-2, "", None, "s", 0), (-3, "12 + 4", "en", "s", 6), (-4, "漢字仮名交じり文" * 20, None, "s", 160)], DOCS)
    kept = {row.doc_id: row.lang for row in keep_known_languages(docs.unionByName(odd)).collect()}
    given = {row.doc_id: row.lang for row in docs.collect()}
    assert set(kept) == set(given) and None not in kept.values()
    assert all(kept[i] == lang for i, lang in given.items() if lang)


def test_archives_give_every_page_back(spark):
    pages = [(5, "http://a/", "same"), (3, None, "same"), (3, None, "same"), (7, "http://b/\n", None), (8, "u", ""), (9, "v", "é" * 40000), (None, "w", "same"), (9, "v", "other")]
    table = spark.createDataFrame([(*page, 1) for page in pages], "page_id bigint, url string, html string, digest int")
    folder = shared_work_dir(spark, "caskworks", "archive-test", uuid.uuid4().hex)
    manifest = write_archive(table, folder, file_bytes=1000).collect()
    assert sum(row.records for row in manifest) == len(pages)
    rows = read_archive(spark, folder).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    found = sorted((row.page_id or 0, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to or 0) for row in rows)
    expected = sorted([
        (3, 4, digest("same"), "response", 0), (3, 4, digest("same"), "revisit", 3), (5, 4, digest("same"), "revisit", 3), (0, 4, digest("same"), "response", 0),
        (7, 0, digest(""), "response", 0), (8, 0, digest(""), "revisit", 7), (9, 80000, digest("é" * 40000), "response", 0), (9, 5, digest("other"), "response", 0),
    ])
    assert found == expected
    again = write_archive(table.repartition(5), folder + "-again", file_bytes=1000).collect()
    assert sorted(again) == sorted(manifest)
    assert write_archive(table.limit(0), folder + "-none").count() == read_archive(spark, folder + "-none").count() == 0


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    docs = documents(spark, [words(i, 3) for i in range(3000)] + [(5, words(5, 3)), (None, None), (None, None)])
    rows = shard_documents(docs, even_topology(24), even_topology(25)).collect()
    assert len(rows) == 3003
    for shard in range(24):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    moved = [row for row in rows if row.shard != row.grown_shard]
    assert moved and {row.grown_shard for row in moved} == {24}
    assert shard_documents(docs.limit(0), even_topology(24), even_topology(25)).count() == 0


def test_url_rules_and_models(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = [
        ("https://a.Example.NET/en/x?q", "example.net/en/", "allow"), ("http://example.net/de/", "net/", "block"), ("http://fr.org/fr/1", "org/fr/", "allow"),
        ("http://notexample.net/en/", "net/", "block"), ("http://x.net", None, None), ("no scheme", None, None), (None, None, None), ("", None, None),
    ]
    more = [(f"http://good{i}.org/fr/news/{i}", "org/fr/", "allow") for i in range(80)] + [(f"http://spam{i}.net/win/{i}", "net/", "block") for i in range(80)]
    urls += more + [("http://good7.com/fr/news/3", None, "allow"), ("http://spam9.com/win/7", None, "block")]
    pages = spark.createDataFrame([(i, url, "x") for i, (url, _, _) in enumerate(urls)], "page_id bigint, url string, rule string")
    found = {row.page_id: row for row in filter_urls(pages, rules).collect()}
    for i, (_, rule, verdict) in enumerate(urls):
        assert found[i].rule == rule and found[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (found[0].host, found[0].path, found[4].path, found[6].host) == ("a.example.net", "/en/x", "", "")
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_url_scores_follow_exact_counts_of_many_grams(spark):
    # Made-up URLs of random letters: far more different grams than short tables of real ones have.
    pick = random.Random(4)
    urls = [f"http://{kind}/{''.join(pick.choices(string.ascii_letters + string.digits, k=60))}" for kind in ("a.org/fr", "b.net", "c.com") for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").repartition(3)
    found = {row.page_id: row.score for row in filter_urls(pages, [("org", "/fr/", "allow"), ("net", "/", "block")]).collect()}
    unseen = {row.page_id for row in pages.where("pmod(xxhash64(url), 5) = 0").collect()}
    seen, before = [Counter(), Counter()], [Counter(), Counter()]
    grams = lambda url: [[("\0" * 4 + url)[i + 5 - size : i + 5] for size in range(1, 6)] for i in range(len(url))]
    for i, url in enumerate(urls[:3000]):
        if i not in unseen:
            for gram in (gram for sizes in grams(url) for gram in sizes):
                seen[i >= 1500][gram] += 1
                before[i >= 1500][len(gram), gram[:-1]] += 1
    assert len(seen[0] | seen[1]) > 1 << 17
    for i in range(3000, 3100):
        score = 0.0
        for sizes in grams(urls[i]):
            chance = [1 / 256, 1 / 256]
            for gram in sizes:
                chance = [(seen[k][gram] + 2 * chance[k]) / (before[k][len(gram), gram[:-1]] + 2) for k in (0, 1)]
            score += math.log(chance[0] / chance[1])
        assert math.isclose(found[i], score / len(urls[i]), abs_tol=1e-9)

"""Runnable jobs of the training-data operators over a folder of ``<table>.parquet`` tables.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from caskworks.llm import bpe, decontaminate, language_id, mtree, ranking, repeats, sharding, simhash, url_filter, warc
from caskworks.llm import token_counts as counts
from caskworks.sources.tables import shared_work_dir

#: Host, start of the path and verdict of the rules that page URLs are held against.
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]
#: Shards that the documents are dealt to.
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens."""
    return counts.token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    return language_id.predict_languages(_table(spark, folder, "documents"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page URL."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    docs = _table(spark, folder, "documents")
    return sharding.shard_documents(docs, sharding.even_topology(SHARDS), sharding.even_topology(SHARDS + 1))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives on shared storage and list the records read back."""
    target = shared_work_dir(spark, "caskworks", "warc", uuid.uuid4().hex)
    warc.write_archive(_table(spark, folder, "pages"), target)
    found = warc.read_archive(spark, target, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; near duplicates share a group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut."""
    return repeats.repeat_digests(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how alike they are."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return mtree.top_products(_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit the text of each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

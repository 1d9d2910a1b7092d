"""Prepare a corpus for training: from raw documents to token ids.

Each stage works on all documents that the one before it kept, and its result is written
as Parquet to shared storage before the next one reads it, so a lost executor costs part of
one stage at most. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskworks.llm import bpe, decontaminate, language_id, repeats, simhash
from caskworks.llm.jobs import tokenizer_file
from caskworks.sources.tables import shared_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their language and reject those in none that is known."""
    return language_id.keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, words=3, bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that also occur earlier; drop documents that held nothing else."""
    return repeats.cut_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``text`` is what the ids decode to."""
    coded = bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), ("doc_id", "lang", "source"), with_decoded=True)
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_items", benchmark_items),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_work_dir(spark, "caskworks", "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Prepare a training corpus: clean, deduplicate, mix and tokenise ``documents``.

Each stage takes the documents that the one before kept, and returns the
documents that go on with all their columns; the last returns token ids.
Every stage's result is written as Parquet under ``spark.checkpoint.dir`` and
read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tagtide.llm.queries import MIXING_EXPONENT, RANKS_FILE
from tagtide.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted to the labelled ones among them."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good_documents(docs, quality.fit_quality(docs, labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in shuffled order."""
    sizes = mixing.source_bytes(docs)
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, MIXING_EXPONENT))
    return mixing.mix_sources(spark, docs, rates)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, in the mixture's order."""
    return bpe.encode_documents(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    root = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

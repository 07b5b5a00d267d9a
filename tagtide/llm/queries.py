"""Corpus jobs: ``fn(spark, tables_dir) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import bpe, exact_dedup, language, mixing, near_dedup, quality, secret_scan, sharding, vector_search

SHARDS = 24
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Sources are weighted by the square root of their size.
MIXING_EXPONENT = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word and line counts, and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    return quality.quality_report(docs, quality.fit_quality(docs, _table(spark, tables_dir, "labels")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    found = exact_dedup.exact_duplicates(spark, _table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: documents repeated to their source's target weight, in shuffled order."""
    docs = _table(spark, tables_dir, "documents")
    sizes = mixing.source_bytes(docs)
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, MIXING_EXPONENT))
    return mixing.mix_sources(spark, docs, rates, copy_column="copy")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal bytes, words and rows."""
    placed = sharding.assign_shards(spark, _table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to.

    The ranks lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    tokens = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return bpe.encode_documents(_table(spark, tables_dir, "documents"), tokens, digests=True)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the common kinds, and the spans of all kinds."""
    found = secret_scan.scan_documents(_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near duplicates."""
    return near_dedup.near_duplicates(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents, by a hash of doc_id, is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, components taken in steps of 1 / 64."""
    rows = _table(spark, tables_dir, "embeddings")
    return vector_search.top_inner_products(rows, F.col("vec_id") % 20 == 0, k=20, scale=64)

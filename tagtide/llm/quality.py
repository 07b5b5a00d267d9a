"""Quality rules: boosted trees over statistics of each document's words and lines.

Two fixed rules come first: a text of under ten words fails, and so does one
in which over a fifth of the words lie in repeated five-word windows.  Trees
fitted to labelled documents judge the rest.  The forest may not raise a
document's quality for more symbols, repeated lines or repeated passages.

Null and empty texts have no words and fail.  Without labelled documents of
both classes there is no forest, and the fixed rules decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm.trees import Forest, fit_forest
from tagtide.llm.words import repeated_window_words, slices, word_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Labelled documents that the forest is fitted to, at most; those with the smallest hash of doc_id.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: For log words, letters per word, symbols per word, distinct words, repeated lines, repeated windows.
MONOTONE = (0, 0, -1, 0, -1, -1)


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int, int]:
    """The values of ``COUNTS``, then the number of distinct words and of lines."""
    if not text:
        return (0,) * 7
    data = text.encode()
    words = data.split()
    lines = data.split(b"\n")
    repeated_lines = 0
    if len(set(lines)) < len(lines):
        lines = [line for line in lines if line and not line.isspace()]
        repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, b" \t\n\v\f\r")),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        repeated_lines,
        repeated_window_words(word_hashes(words)),
        len(set(words)),
        len(lines),
    )


def counts_of(texts: pa.Array) -> np.ndarray:
    # One text at a time becomes a Python string, so a batch of long texts is held only once.
    return np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, 7)


def features(counts: np.ndarray) -> np.ndarray:
    """What the trees see of each document: shares, so that length alone says little."""
    n, chars, symbols, dup_lines, repeated, distinct, lines = counts.T.astype(float)
    n1 = np.maximum(n, 1)
    return np.stack(
        [np.log1p(n), chars / n1, symbols / n1, distinct / n1, dup_lines / np.maximum(lines, 1), repeated / n1], axis=1
    )


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def judge(counts: np.ndarray, forest: Forest | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the fixed rules fail each document, its probability of good quality, and whether it stays."""
    failed = base_failed(counts)
    score = forest.probability(features(counts)) if forest else np.where(failed, 0.0, 1.0)
    return failed, score, ~failed & (score >= 0.5)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Forest | None:
    """Fit the forest to at most ``max_labelled`` documents that have a quality label (``doc_id, quality``)."""
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").cast("long").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The sample has two numbers a row and max_labelled rows at most, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column("quality"), *(pa.array(c) for c in counts_of(batch.column("text")).T)]
            yield pa.RecordBatch.from_arrays(columns, names=["quality", *(f"c{i}" for i in range(7))])

    rows = texts.mapInArrow(count, "quality long, " + ", ".join(f"c{i} long" for i in range(7))).toPandas().to_numpy()
    if len(rows) == 0 or len(set(rows[:, 0])) < 2:
        return None
    rows = rows[np.lexsort(rows.T)]  # the same forest whatever order the rows came in
    judged = rows[~base_failed(rows[:, 1:])]
    if len(set(judged[:, 0])) < 2:
        judged = rows
    return fit_forest(features(judged[:, 1:]), judged[:, 0].astype(float), MONOTONE)


def quality_report(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Per document: its counts, whether the fixed rules fail it, its score, and whether it stays."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = counts_of(batch.column("text"))
            failed, score, kept = judge(counts, forest)
            columns = [batch.column("doc_id"), *(pa.array(c) for c in counts.T[:5])]
            columns += [pa.array(failed), pa.array(kept), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType(
        [docs.schema["doc_id"]]
        + [T.StructField(name, T.LongType()) for name in COUNTS]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
        + [T.StructField("quality_score", T.DoubleType())]
    )
    return docs.select("doc_id", "text").mapInArrow(report, schema)


def keep_good_documents(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """The documents that pass, with all their columns as they are."""

    # Only the texts go to Python, and one boolean for each comes back.
    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        return pa.array(judge(counts_of(texts), forest)[2])

    return docs.where(is_good("text"))

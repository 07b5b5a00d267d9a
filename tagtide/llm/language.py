"""Identify languages with a string kernel on n-grams.

The kernel of two texts is the number of distinct n-grams of one to three
characters that both hold, over the geometric mean of their own numbers.  A
few texts serve as landmarks (the Nystroem method), and kernel ridge
regression on the kernels with them is fitted for each language against the
rest.  Whole batches are scored by two matrix products.

Texts that are null or have no letter are ``und`` with a score of 0, and so is
every text if no labelled one could be learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm.words import slices

UNDETERMINED = "und"
#: Labelled texts learned from, at most: of each language, and in all.
PER_LANGUAGE, MAX_LABELLED = 400, 8_000
LANDMARKS = 128
RIDGE = 1e-3
#: N-grams are told apart by hashes of so many bits.
_GRAM_BITS = 14
_LONGEST_GRAM = 3
_ROWS_AT_ONCE = 256
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def gram_presence(texts: list[str]) -> np.ndarray:
    """Per text, a row with the weight of each n-gram it holds; the product of two rows is their kernel."""
    rows = np.zeros((len(texts), 1 << _GRAM_BITS), np.float32)
    for row, text in zip(rows, texts):
        letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        grams = np.zeros(len(letters), np.uint32)
        for n in range(1, _LONGEST_GRAM + 1):
            grams = grams[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1 :] + np.uint32(n)
            row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _GRAM_BITS)] = 1
        row /= max(1.0, float(np.sqrt(row.sum())))
    return rows


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit to a bounded sample of the documents with a text and a ``lang``."""
    labelled = docs.where("text is not null and lang is not null and doc_id is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", place.alias("place")).where(F.col("place") <= PER_LANGUAGE)
    # MAX_LABELLED numbers may be broadcast.
    chosen = chosen.orderBy("place", "doc_id").limit(MAX_LABELLED).select("doc_id")
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                rows = [np.packbits(row > 0).tobytes() for row in gram_presence(part.column("text").to_pylist())]
                columns = [part.column("doc_id"), part.column("lang"), pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "grams"])

    schema = T.StructType([docs.schema["doc_id"]]).add("lang", "string").add("grams", "binary")
    sample = sorted(texts.mapInArrow(grams, schema).collect(), key=lambda row: (row.doc_id, row.lang, row.grams))
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    rows = np.unpackbits(np.array([np.frombuffer(row.grams, np.uint8) for row in sample]), axis=1).astype(np.float32)
    rows /= np.maximum(1, np.sqrt(rows.sum(axis=1, keepdims=True)))
    target = np.array([[1.0 if row.lang == lang else -1.0 for lang in languages] for row in sample])
    # As many landmarks of each language as there are, in turn.
    seen = dict.fromkeys(languages, 0)
    turn = []
    for row in sample:
        turn.append(seen[row.lang])
        seen[row.lang] += 1
    landmarks = rows[np.argsort(turn, kind="stable")[:LANDMARKS]]
    across, among = (rows @ landmarks.T).astype(float), (landmarks @ landmarks.T).astype(float)
    # Languages with fewer texts weigh as much as others.
    weight = np.array([len(sample) / (len(languages) * seen[row.lang]) for row in sample])[:, None]
    system = across.T @ (weight * across) + RIDGE * len(sample) * among + 1e-6 * np.eye(len(landmarks))
    weights = np.linalg.solve(system, across.T @ (weight * target))
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its score from 0 to 1."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    written = [i for i, text in enumerate(texts) if model and text and _LETTER.search(text)]
    for start in range(0, len(written), _ROWS_AT_ONCE):
        part = written[start : start + _ROWS_AT_ONCE]
        kernels = gram_presence([texts[i] for i in part]) @ model.landmarks.T
        margins = kernels @ model.weights
        for i, best, margin in zip(part, margins.argmax(axis=1), margins.max(axis=1)):
            names[i], scores[i] = model.languages[best], min(1.0, max(0.0, (float(margin) + 1) / 2))
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of each document, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # LANDMARKS rows, whatever the corpus

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = predict(shared.value, batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    schema = T.StructType([docs.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(identify, schema)

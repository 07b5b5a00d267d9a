"""Vector search, conversation prefixes and spelling variants against brute-force versions of them."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import prefix_trie, spelling, vector_search

VECTORS_DDL = "vec_id long, embedding array<float>, score string"


def _brute_search(rows, k, scale):
    sound = {i: [math.floor(float(x) * scale) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for query in (i for i in sound if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(sound[query], v)), i) for i, v in sound.items() if i != query and len(v) == len(sound[query])]
        found |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (7, 50)])
def test_vector_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", blocks[1])
    draw = np.random.default_rng(1)
    made = [(i, [float(x) for x in draw.normal(size=10).astype(np.float32)], "clashing name") for i in range(300)]
    made += [(i, [0.5] * 10, None) for i in range(300, 340)]  # many ties
    made += [(1000, None, None), (1020, [], None), (1040, [1.0, None], None), (1060, [math.nan, 1.0], None), (1080, [math.inf, 1.0], None)]
    made += [(None, [1.0] * 10, None), (1100, [1.0, 2.0], None), (1101, [3.0, -2.0], None), (1120, [1e9] * 3, None), (1121, [-1e9, 1e9, 5.0], None)]
    rows = spark.createDataFrame(made, VECTORS_DDL)
    found = vector_search.top_inner_products(rows, F.col("vec_id") % 20 == 0, k=5, scale=64)
    assert {tuple(r) for r in found.collect()} == _brute_search(made, 5, 64)
    again = vector_search.top_inner_products(rows.union(rows), F.col("vec_id") % 20 == 0, k=5, scale=64)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.collect()}


def test_vector_search_without_vectors(spark):
    none = spark.createDataFrame([], VECTORS_DDL)
    assert vector_search.top_inner_products(none, F.lit(True), k=5, scale=64).count() == 0


def test_segment_bounds_are_never_below_the_product():
    draw = np.random.default_rng(2)
    one, other = draw.normal(size=(40, 13)), draw.normal(size=(50, 13))
    bounds = [vector_search.segment_statistics(one, n) @ vector_search.segment_statistics(other, n).T for n in (1, 4, 13, 16)]
    for bound in bounds:
        assert (bound >= one @ other.T - 1e-9).all()
    assert np.allclose(bounds[-1], one @ other.T)


def _brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = Counter()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(leaf == other[:-1] for other in members if other)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows[own[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_trie_equals_brute_force(spark, chunk):
    """Made-up turns, few of them different, so that many conversations begin alike."""
    draw = random.Random(3)
    said = [("user", "é?"), ("assistant", "b" * 9), ("user", ""), ("", "b")]
    conversations = {i: [draw.choice(said) for _ in range(draw.randint(1, 6))] for i in range(60)}
    conversations |= {100 + i: [said[0]] * 3 for i in range(20)} | {200: [said[1]] * 300, -5: [], 201: []}
    rows = [(i, turn, role or None, text or None, 0) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "left out", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = Counter(tuple(row) for row in prefix_trie.prefix_trie(spark, table, ids, chunk=chunk).collect())
    assert found == _brute_trie(conversations)


def test_trie_takes_turns_in_order_and_null_first(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b")]
    found = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r["depth"], r["n_convs"]) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(spark, none).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute_variants(counts: dict[str, int]) -> set:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("share", [8192, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(spelling, "SHARE", share)
    draw = random.Random(4)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 8))): draw.choice([5, 5, 6, 30, 200]) for _ in range(250)}
    counts |= {"x" * 3000: 5, "x" * 3001: 25, "x" * 3002: 125, "𝔸bcdef": 9, "bcdefg": 5, "bcdef𝔸": 50}
    few = {"abcabcabc": 4, "short": 50}
    words = [(word,) for word, n in (counts | few).items() for _ in range(n)]
    table = spark.createDataFrame([*words, *[(None,)] * 9], "word string")
    assert {tuple(row) for row in spelling.spelling_variants(spark, table).collect()} == _brute_variants(counts)


def test_words_of_documents(spark, no_docs):
    rows = [(1, "Ab1cÉd×Éa ÀÿĀK"), (2, None), (3, ""), (None, "ab AB")]
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, "ab"), (1, "cÉd×Éa"), (1, "Àÿ"), (1, "k"), (None, "ab"), (None, "ab")])
    assert spelling.spelling_variants(spark, spelling.document_words(no_docs)).count() == 0

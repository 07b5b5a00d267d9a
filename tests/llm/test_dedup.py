from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tagtide.llm import exact_dedup, near_dedup
from tagtide.llm.words import shingle_set
from tests.llm.conftest import changed, words


def exact_groups(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids)) for ids in groups.values() for i in ids}


def test_exact_duplicates_match_brute_force(spark, docs, texts):
    found = exact_dedup.exact_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == exact_groups(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_texts_that_share_a_digest_are_told_apart(spark, docs, texts):
    weak = exact_dedup.exact_duplicates(spark, docs, digest=lambda text: (F.length(text) % 3).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in weak.collect()} == exact_groups(texts)


def test_dropping_exact_duplicates_keeps_columns_and_one_row_of_each_text(spark, docs, texts, no_docs):
    kept = exact_dedup.drop_exact_duplicates(spark, docs.unionByName(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({first for first, _ in exact_groups(texts).values()})
    assert exact_dedup.drop_exact_duplicates(spark, no_docs).count() == 0


def test_dropping_exact_duplicates_keeps_every_text_of_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (2, "c"), (2, "d"), (2, "e"), (2, "e"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(spark, docs).collect()
    assert sorted(r.text or "" for r in kept) == ["", "a", "b", "c", "d", "e"]


def near_groups(texts):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    part = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and part[i] != part[j] and sets[i]:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    low, high = sorted((part[i], part[j]))
                    part = {k: low if p == high else p for k, p in part.items()}
    return {i: (len(sets[i]), part[i], part[i] == i) for i in texts}


def test_near_duplicates_match_brute_force(spark, docs, texts):
    found = near_dedup.near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == near_groups(texts)


def test_dropping_near_duplicates_keeps_columns(spark, docs, texts, no_docs):
    kept = near_dedup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, _, stays) in near_groups(texts).items() if stays)
    assert near_dedup.drop_near_duplicates(spark, no_docs).count() == 0


def test_dropping_near_duplicates_keeps_every_text_of_missing_and_repeated_ids(spark):
    one, two, three, four = (" ".join(words(seed, 100)) for seed in range(4))
    rows = [(None, one), (None, two), (None, two + " x"), (1, three), (2, three + " x"), (2, four), (2, four), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    found = [(r.text or "").removesuffix(" x") for r in kept.collect()]
    assert sorted(found) == sorted([one, two, three, four, "", ""])


def test_similar_sets_have_a_rare_value_in_common(spark):
    """Sets of every size that are just similar enough; the shared values are common, the others rare."""
    rows = []
    for size in range(4, 41):
        kept = -(-3 * size // 4)
        rows += [(10 * size, list(range(size))), (10 * size + 1, list(range(size - kept, size)))]
    texts = spark.createDataFrame(rows, "doc_id long, values array<long>")
    lists = near_dedup.rarest_lists(texts, near_dedup.prefix_length(F.lit(0), F.size("values"))).collect()
    listed = {doc_id: {row["key"] for row in lists if row["id"] == doc_id} for doc_id, _ in rows}
    assert all(listed[10 * size] & listed[10 * size + 1] for size in range(4, 41))


def test_near_duplicates_with_unlike_sketches_are_linked(spark):
    base = words(11, 300)
    longer = list(base)
    for i in range(36):  # words whose shingles have small hashes crowd the shared ones out of the sketch
        longer.append(min((f"w{i}x{j}" for j in range(200)), key=lambda w: shingle_set(" ".join([*longer[-4:], w]))[0]))
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(longer))], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(spark, docs).collect()} == {1}


def test_comparisons_of_a_long_list_are_spread_and_complete(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHARE", 20)
    sizes = spark.range(1, 121).selectExpr("id doc_id", "id n_shingles")
    lists = near_dedup.partner_sizes(sizes).selectExpr("7L key", "id", "id part", "size", "least", "most")
    pairs = near_dedup.apart_pairs(lists)
    expected = {(a, b) for a in range(1, 121) for b in range(a + 1, 121) if 4 * a >= 3 * b}
    assert {(p.a, p.b) for p in pairs.collect()} == expected
    keys = re.findall(r"Join \[(.*?)\], \[", pairs._jdf.queryExecution().executedPlan().toString())
    assert any("band" in key and "share" in key for key in keys)


def test_texts_too_far_from_a_group_of_near_copies_are_not_compared_with_it(spark, monkeypatch):
    base, compared, apart_pairs = words(3, 120), [], near_dedup.apart_pairs

    def counted(*args, **options):
        pairs = apart_pairs(*args, **options)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "apart_pairs", counted)
    # Half of the texts differ from the base in one word, the others in eight.
    texts = {i: " ".join(changed(base, i, 1 if i % 2 else 8)) for i in range(1, 121)}
    found = near_dedup.near_duplicates(spark, spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == near_groups(texts)
    assert sum(compared) <= len(texts)

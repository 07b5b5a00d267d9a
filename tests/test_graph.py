"""Graph jobs against brute-force answers computed in plain Python and numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tagtide.operators import components, graph
from tagtide.queries import graphs
from tests.conftest import duckdb_views, tables_dir

EDGES_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL)) AS tags
  FROM archive_records
), e AS (SELECT rid, unnest(tags) AS tag FROM s)
SELECT a.tag, b.tag, count(*) FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    folder = tables_dir(request.param)
    con = duckdb_views(folder)
    edges = con.execute(EDGES_SQL).fetchall()
    tags = [r[0] for r in con.execute(
        "SELECT DISTINCT h FROM (SELECT unnest(hashtags) AS h FROM archive_records) WHERE h IS NOT NULL").fetchall()]
    return folder, edges, tags


def test_components_match_union_find(spark, sf001):
    folder, edges, tags = sf001
    parent = {t: t for t in tags}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for t in tags:
        groups.setdefault(find(t), []).append(t)
    expected = {t: min(members) for members in groups.values() for t in members}
    got = {r["hashtag"]: r["component"] for r in graphs.hashtag_components(spark, folder).collect()}
    assert got == expected


def _union_find_components(pairs, tags):
    parent = {t: t for t in tags}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {t: find(t) for t in tags}


@pytest.mark.parametrize("order,length", [("rising", 400), ("shuffled", 1000)])
def test_components_settle_on_long_chains(spark, monkeypatch, order, length):
    # Made-up records: a long chain of tags (each neighbour pair in 5
    # records), a second 60-tag chain, a pair seen too rarely to link, and
    # odd rows.  Ordered chains must settle in far fewer rounds than hops.
    names = [f"t{i:04d}" for i in range(length)]
    if order == "shuffled":
        names = [names[i] for i in np.random.default_rng(7).permutation(len(names))]
    second = [f"u{i:02d}" for i in range(60)]
    rows = [(i, [a, b]) for chain in (names, second) for a, b in zip(chain, chain[1:]) for i in range(5)]
    rows += [(0, ["rare1", "rare2"])] * 4 + [(None, None), (1, [None, "u05", "u05"]), (2, [])]
    records = spark.createDataFrame(rows, "timestamp long, hashtags array<string>")
    chain_pairs = [p for chain in (names, second) for p in zip(chain, chain[1:])]
    tags = set(names) | set(second) | {"rare1", "rare2"}
    expected = _union_find_components(chain_pairs, tags)
    rounds = []
    small_star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda links: rounds.append(1) or small_star(links))
    got = {r["hashtag"]: r["component"] for r in graph.connected_components(spark, records, 5).collect()}
    assert got == expected
    assert len(rounds) <= 20


def test_pagerank_matches_linear_solve(spark, sf001):
    folder, edges, _ = sf001
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {t: i for i, t in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = c
    p = w / w.sum(axis=1, keepdims=True)  # row u: share of u's weight going to v
    d = 0.85
    exact = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    got = {r["hashtag"]: r["pagerank"] for r in graphs.hashtag_pagerank(spark, folder).collect()}
    assert set(got) == set(names)
    for t, i in index.items():
        assert abs(got[t] - exact[i]) <= 1e-4 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_clusters_split_two_planted_topics(spark):
    # Made-up records: two tight topics sharing one weak bridge, plus a lone tag.
    rows = [(i, ["a1", "a2", "a3"]) for i in range(20)] + [(i, ["b1", "b2", "b3"]) for i in range(20)]
    rows += [(0, ["a1", "b1"])] * 5 + [(0, ["solo"])] + [(None, None), (1, [None, "a2", "a2"])]
    records = spark.createDataFrame(rows, "timestamp long, hashtags array<string>")
    got = {r["hashtag"]: (r["cluster"], r["cluster_size"]) for r in graph.topic_clusters(spark, records, 5).collect()}
    assert got["a1"][0] == got["a2"][0] == got["a3"][0]
    assert got["b1"][0] == got["b2"][0] == got["b3"][0]
    assert got["a1"][0] != got["b1"][0]
    assert got["a1"][0] in {"a1", "a2", "a3"} and got["b1"][0] in {"b1", "b2", "b3"}
    assert got["solo"] == ("solo", 1)
    assert got["a1"][1] == got["b1"][1] == 3


def test_clusters_stay_within_components(spark, sf001):
    folder = sf001[0]
    comp = {r["hashtag"]: r["component"] for r in graphs.hashtag_components(spark, folder).collect()}
    clusters = graphs.hashtag_clusters(spark, folder).collect()
    assert {r["hashtag"] for r in clusters} == set(comp)
    by_cluster: dict[str, set[str]] = {}
    for r in clusters:
        by_cluster.setdefault(r["cluster"], set()).add(comp[r["hashtag"]])
    assert all(len(c) == 1 for c in by_cluster.values())

"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt out in blocks by a hash of their ids, and
each block of queries meets each block of candidates.  Within a pair of blocks,
vectors are first compared by segment statistics.  With segments of length L,
and the means m and deviations s of two vectors' segments,

    |a - b|^2 >= sum of L * ((m_a - m_b)^2 + (s_a - s_b)^2),

so their inner product is at most the sum of L * (m_a * m_b + s_a * s_b).
Candidates that cannot reach a query's best scores so far are left out, at few
long segments first and then at more and shorter ones.  Exact distances are
computed for the survivors, as the inner products that they are made of.  No true
result is lost.

Vectors that are null, empty or hold a null or a non-finite component take no
part, and nor do rows without an id.  Rows that share an id count as one, with the
smallest of their vectors.  Vectors meet those of their own length only.  Equal
scores are ranked by id.  Scores must fit into 64 bits.  Other columns are
ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one block of queries and of one block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 16_384, 8_192
#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)
#: So many queries and candidates are compared at a time.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 256, 2048


def whole_components(vector: str, scale: int) -> Column:
    """The vector with each component x as floor(scale * x); null if it takes no part."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    limit = F.lit(float("inf"))
    sound = F.forall(numbers, lambda x: F.coalesce((x > -limit) & (x < limit), F.lit(False)))
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    return F.when(sound & (F.size(numbers) > 0), whole)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, times the root of their length."""
    bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(bounds)
    means = np.add.reduceat(vectors, bounds[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, bounds[:-1], axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(squares)])


class _Best:
    """The k best scores so far of each query of a block, with the candidates' ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.queries = k, queries
        self.rows, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(queries, -np.inf)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(rows):
            return
        rows, ids, scores = (np.concatenate(x) for x in ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        firsts = np.searchsorted(rows, np.arange(self.queries))
        place = np.arange(len(rows)) - firsts[rows]
        kept = order[place < self.k]
        self.rows, self.ids, self.scores = rows[place < self.k], ids[kept], scores[kept]
        full = place == self.k - 1
        self.least[rows[full]] = scores[order[full]]


def best_of_blocks(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores: the k candidates of each query with the largest inner products.

    The vectors are rows of whole numbers.
    """
    # Long vectors first, since they have the largest scores.
    order = np.argsort(-np.square(vectors, dtype=float).sum(1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    real_queries, real_vectors = queries.astype(float), vectors.astype(float)
    # No product is larger than this; up to 2 ** 53, sums of whole numbers are exact as floating-point numbers.
    largest = np.sqrt(np.square(real_queries).sum(1) * np.square(real_vectors).sum(1).max())
    if largest.max() < 2**53:
        queries, vectors = real_queries, real_vectors
    levels = [(segment_statistics(real_queries, n), segment_statistics(real_vectors, n)) for n in LEVELS]
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        asked = slice(first, first + QUERIES_AT_ONCE)
        best = _Best(len(queries[asked]), k)
        for start in range(0, len(vectors), CANDIDATES_AT_ONCE):
            some = slice(start, start + CANDIDATES_AT_ONCE)
            # The bounds are rounded, so they get a little room.
            wanted = (best.least - 1e-9 * (1 + largest[asked]))[:, None]
            alive = query_ids[asked, None] != ids[None, some]
            columns = np.arange(alive.shape[1])
            for of_queries, of_vectors in levels:
                alive &= of_queries[asked] @ of_vectors[some][columns].T >= wanted
                left = alive.any(0)
                alive, columns = alive[:, left], columns[left]
            scores = queries[asked] @ vectors[some][columns].T
            rows, places = np.nonzero(alive & (scores >= best.least[:, None]))
            best.add(rows, ids[some][columns[places]], scores[rows, places].astype(np.int64))
        found.append((query_ids[asked][best.rows], best.ids, best.scores))
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def top_inner_products(rows: DataFrame, is_query: Column, k: int, scale: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best candidates of each row that ``is_query`` holds for.

    Ids are integers.  Scores are inner products of the vectors' components
    after floor(scale * x).  Every other row is a candidate.
    """
    known = rows.select(F.col(id_column).cast("long").alias("id"), whole_components(vector, scale).alias("vector"), is_query.alias("asks"))
    known = known.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    n_rows, n_queries = known.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shares, blocks = -(-n_rows // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each vector in its own part, once for every part of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own), every)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return empty
        query_ids = queries.column("id").to_numpy()
        ids = candidates.column("id").to_numpy()
        best = best_of_blocks(query_ids, _matrix(queries.column("vector")), ids, _matrix(candidates.column("vector")), k)
        return pa.table([pa.array(column) for column in best], names=empty.column_names)

    empty = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
    keys = ["length", "block", "share"]
    queries = dealt(known.where("asks"), "block", blocks, "share", shares).groupBy(*keys)
    candidates = dealt(known, "share", shares, "block", blocks).groupBy(*keys)
    found = queries.cogroup(candidates).applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

"""The trie of conversations' common beginnings: what they share, and what sharing it saves.

Each distinct sequence of first turns is a node, and the conversations that
begin with it are its members.  Conversations are sorted by their turns, so a
node's members are neighbours.  With the number of turns that each conversation
has in common with the one before (its LCP), a table of minima over runs of 1,
2, 4, ... of these numbers lets every prefix search for the first and the last of its
members by itself, in steps of halving size.  Sums over a node's members and
descendants are then differences of running sums.

The sorted conversations are cut into chunks, each the work of one task.  Nodes
that a cut divides, no more than the longest conversation has turns for each
cut, are counted in parts and put together afterwards.  So however many
conversations are alike, no task holds them all.  Only digests and lengths of
turns are shuffled, not their texts.

Turns go by number, null first, and equal numbers by a digest of role and text.
A null role or text counts as empty.  Rows without a conversation's id are left
out, other columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.operators.joins import join_small
from tagtide.session import scratch_path

#: Conversations of one chunk; there are more and smaller chunks if that keeps more cores busy.
CHUNK, SMALL_CHUNK = 200_000, 1_000

NODE_DDL = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary, ends array<long>"
)
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NO_ENDS = hashlib.sha256().hexdigest()


class MinimumTable:
    """Minima of all runs of 1, 2, 4, ... neighbouring numbers."""

    def __init__(self, numbers: np.ndarray):
        self.levels = [numbers]
        while 2 ** len(self.levels) <= len(numbers):
            half = 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least number from each place ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for i, minima in enumerate(self.levels):
            here = level == i
            found[here] = np.minimum(minima[first[here]], minima[last[here] - 2**i + 1])
        return found

    def last_reached(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far to the right of each place the numbers after it stay at ``least`` or more."""
        places = places.copy()
        for i, minima in reversed(list(enumerate(self.levels))):
            able = np.flatnonzero(places + 1 < len(minima))
            able = able[minima[places[able] + 1] >= least[able]]
            places[able] += 2**i
        return places

    def first_reached(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far to the left the numbers down to the one after it, and that at the place itself, stay so."""
        places = places.copy()
        for i, minima in reversed(list(enumerate(self.levels))):
            able = np.flatnonzero(places - 2**i >= 0)
            able = able[minima[places[able] - 2**i + 1] >= least[able]]
            places[able] -= 2**i
        return places


def common_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    common = np.zeros(len(starts), np.int64)
    common[:1] = -1
    alike, depth = np.arange(1, len(starts)), 0
    while len(alike):
        alike = alike[(lengths[alike] > depth) & (lengths[alike - 1] > depth)]
        alike = alike[(turns[starts[alike] + depth] == turns[starts[alike - 1] + depth]).all(1)]
        common[alike] += 1
        depth += 1
    return common


def _prefix_keys(turns: np.ndarray, longest: int) -> list[bytes]:
    """A digest of each prefix of a conversation, from none to ``longest`` turns."""
    state = hashlib.md5()
    keys = [state.digest()]
    for turn in turns[: max(longest, 0)]:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def chunk_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one chunk of sorted conversations, with what they have in this chunk.

    ``table`` has ``place, conv_id, turns, sizes``.  Rows without a conv_id at
    its ends are the last conversation before the chunk and the first after it.
    Nodes that go on outside have a ``key`` and their ``ends``; the others are done.
    """
    table = table.sort_by("place")
    real = np.flatnonzero(table.column("conv_id").is_valid().to_numpy())
    rows = slice(real[0], real[-1] + 1)
    every = table.column("turns").combine_chunks()
    lengths = every.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(every.flatten().to_pylist()), np.uint64).reshape(-1, 2)
    common = np.append(common_turns(turns, starts, lengths), -1)
    common, after, starts, lengths = common[rows], common[rows.stop], starts[rows], lengths[rows]
    ids = table.column("conv_id").to_numpy()[rows].astype(np.int64)
    # Running sums of the texts' bytes, over turns and over conversations.
    sizes = np.concatenate([[0], np.cumsum(table.column("sizes").combine_chunks().flatten().to_numpy())]).astype(np.int64)
    totals = sizes[starts + lengths] - sizes[starts]

    def bytes_before(conversation: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return sizes[starts[conversation] + np.maximum(depth, 0)] - sizes[starts[conversation]]

    def over(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Sums of the values after ``first`` up to ``last``."""
        running = np.cumsum(values)
        return running[last] - running[first]

    # Each conversation brings the prefixes that the one before it lacks; the first of a chunk brings all of its own.
    within = np.append(-1, common[1:])
    new = lengths - within
    offsets = np.cumsum(new) - new
    first = np.repeat(np.arange(len(ids)), new)
    depth = np.arange(len(first)) - offsets[first] + within[first] + 1
    minima = MinimumTable(within)
    last = minima.last_reached(first, depth)

    n_convs = last - first + 1
    smallest = MinimumTable(ids).between(first, last)
    own = totals - bytes_before(np.arange(len(ids)), common)  # bytes of turns that are new nodes
    distinct = over(own, first, last) + totals[first] - bytes_before(first, np.maximum(depth - 1, common[first]))
    repeated = over(totals, first, last) + totals[first] - n_convs * bytes_before(first, depth - 1)
    is_leaf = np.append(common[1:], after) < lengths
    n_leaves = over(is_leaf, first, last) + is_leaf[first]

    parent_first = minima.first_reached(first, depth - 1)
    parent = offsets[parent_first] + depth - 1 - (within[parent_first] + 1)
    parent[0] = 0  # the root has none
    begins_here = (depth > common[first]) & (depth > 0)
    n_children = np.bincount(parent[begins_here], minlength=len(first))

    cut_before = (first == 0) & (common[0] >= depth)
    cut_after = (last == len(ids) - 1) & (after >= depth)
    keys: dict[int, bytes] = {}
    for cut, conversation, longest in ((cut_before, 0, common[0]), (cut_after, -1, after)):
        prefix_keys = _prefix_keys(turns[starts[conversation] :], longest)
        keys |= {node: prefix_keys[depth[node]] for node in np.flatnonzero(cut)}

    # Conversations that end at a node are its first members.
    equal = np.append(False, (common[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    begins = np.flatnonzero(~equal)
    ends_of = dict(zip(begins.tolist(), np.append(begins[1:], len(ids)).tolist()))
    digests, ends = [], []
    for node, (i, ended) in enumerate(zip(first.tolist(), (depth == lengths[first]).tolist())):
        members = ids[i : ends_of[i]] if ended else ids[:0]
        if node in keys:
            digests.append(None)
            ends.append(members)
        else:
            digests.append(hashlib.sha256(",".join(map(str, members.tolist())).encode()).hexdigest() if ended else NO_ENDS)
            ends.append(None)
    has_parent = depth > 0
    columns = [depth, smallest, pa.array(smallest[parent], mask=~has_parent), n_convs, n_children, n_leaves, repeated - distinct]
    columns = [column if isinstance(column, pa.Array) else pa.array(column, pa.int64()) for column in columns]
    parent_keys = [keys.get(p) if h else None for p, h in zip(parent.tolist(), has_parent.tolist())]
    columns += [pa.array(digests, pa.string()), pa.array([keys.get(i) for i in range(len(first))], pa.binary())]
    columns += [pa.array(parent_keys, pa.binary()), pa.array(ends, pa.list_(pa.int64()))]
    return pa.table(columns, names=[field.split()[0] for field in NODE_DDL.split(", ")])


def turn_sequences(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns, sizes``: digests of each conversation's turns in order, and their texts' bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    found = rows.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = found.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.size").alias("sizes"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ends_sha256`` from rows ``key, conv_id`` in order; each number is hashed as it comes."""
    key, state = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if state:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})
                key, state = row["key"], hashlib.sha256(str(row["conv_id"]).encode())
            else:
                state.update(f",{row['conv_id']}".encode())
    if state:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})


def prefix_trie(spark: SparkSession, rows: DataFrame, conversations: DataFrame | None = None, chunk: int = CHUNK) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``rows`` (``conv_id, turn, role, text``).

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns and
    ``parent_conv_id`` its parent's smallest member.  ``n_leaves`` counts childless
    nodes below it or the node itself.  ``saved_tokens`` is what storing each turn
    once saves from here on, in bytes of text.  ``ends_sha256`` is a digest of the
    ids of those that end here.  ``conversations`` (``conv_id``) may add some without turns.
    """
    root = scratch_path(spark, "prefix-trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    sequences = written(turn_sequences(rows, conversations), "sequences")
    count = sequences.count()
    chunks = max(-(-count // chunk), min(spark.sparkContext.defaultParallelism, count // SMALL_CHUNK), 1)
    ordered = sequences.repartitionByRange(chunks, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ordered = ordered.select(F.spark_partition_id().alias("chunk"), F.monotonically_increasing_id().alias("place"), "*")
    ordered = written(ordered, "ordered")

    # One row for each chunk, with its first and last conversation; each goes to the chunk on its other side too.
    edges = ordered.groupBy("chunk").agg(F.min_by("turns", "place").alias("first"), F.max_by("turns", "place").alias("last"))
    beside = Window.orderBy("chunk")
    edges = edges.select("chunk", F.lag("last").over(beside).alias("before"), F.lead("first").over(beside).alias("after"))
    outside = F.explode(F.array(F.struct(F.lit(-1).cast("long").alias("place"), F.col("before").alias("turns")), F.struct(F.lit(2**62).alias("place"), F.col("after").alias("turns"))))
    neighbours = edges.select("chunk", outside.alias("o")).select("chunk", "o.*").where("turns is not null")
    neighbours = neighbours.withColumn("sizes", F.transform("turns", lambda _: F.lit(0).cast("long")))
    parts = ordered.unionByName(neighbours, allowMissingColumns=True).groupBy("chunk").applyInArrow(chunk_nodes, NODE_DDL)
    parts = written(parts, "nodes")

    cut = parts.where("key is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = cut.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *sums)
    ends = cut.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
    digests = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    joined = written(joined.join(digests, "key", "left").fillna(NO_ENDS, "ends_sha256"), "cut-nodes")

    whole = parts.where("key is null").unionByName(joined, allowMissingColumns=True).drop("key", "ends")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("cut_parent"))
    found = join_small(whole, parents, ["parent_key"], "left")
    return found.withColumn("parent_conv_id", F.coalesce("cut_parent", "parent_conv_id")).select(*NODE_COLUMNS)

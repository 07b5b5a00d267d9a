"""Group the spellings of a word: frequent words that differ by a single edit.

Words are near if one inserted, deleted or replaced code point turns one into
the other.  For two words, the common prefix and the common suffix then reach
the longer length minus one.  Blocks of words, as matrices of code points
padded to one width, are compared with each other in one go.

Of near words whose longer one has b code points, one shares the first or the
last b // 2 with the other, so only blocks with such a stem in common are
compared.  A stem that many words share is dealt out in shares, and each pair
of shares is compared by itself; no pair is left out.

A word's form is its most frequent near word, if that is much more frequent.
Its root is found by going from form to form.  Words are null-safe: a null
word counts as none.  An empty table gives no rows, and repeated rows of a
word add to its count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.joins import join_small
from tagtide.session import scratch_path

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form is at least so many times as frequent as the word.
FORM_RATIO = 5
#: Words of one block, and words that share a stem from which on they are dealt out.
BLOCK, SHARE = 128, 8192


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters of each text, with A-Z lower-cased; null texts have none."""
    word = F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word")
    # Of these letters, lower() changes more than A-Z only in words that aren't ASCII.
    ascii_only = F.octet_length("word") == F.length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase))
    return docs.select("doc_id", word).select("doc_id", lowered.alias("word"))


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough; ``words`` has one row for each occurrence."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _common_prefix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``one`` with each row of ``other``."""
    length = np.zeros((len(one), len(other)), np.int32)
    same = np.ones(length.shape, bool)
    for i in range(min(one.shape[1], other.shape[1])):
        same &= one[:, i, None] == other[None, :, i]
        if not same.any():
            break
        length += same
    return length


class _Block:
    """Consecutive rows of a sorted table of words, as matrices read from the left and from the right."""

    def __init__(self, words: list[str], cells: np.ndarray, longest: np.ndarray, from_end: np.ndarray, shares: np.ndarray):
        self.forward, self.backward = _code_points(words), _code_points([word[::-1] for word in words])
        self.lengths = np.fromiter(map(len, words), np.int32, len(words))
        self.cells, self.longest, self.from_end, self.shares = cells, longest, from_end, shares

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Rows of both blocks that lie in one cell and are a single edit apart."""
        longer = np.maximum(self.lengths[:, None], other.lengths[None, :])
        shorter = np.minimum(self.lengths[:, None], other.lengths[None, :])
        prefix = np.minimum(_common_prefix(self.forward, other.forward), shorter)
        suffix = np.minimum(_common_prefix(self.backward, other.backward), shorter)
        found = (self.cells[:, None] == other.cells[None, :]) & (longer == self.longest[:, None])
        found &= (prefix + suffix >= longer - 1) & (prefix < longer)
        # Pairs that share their first half as well come from there.
        found &= ~self.from_end[:, None] | (prefix < self.longest[:, None] // 2)
        return np.nonzero(found)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``SHARE`` rows that end where a cell ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last = batch.column("cell")[-1]
        cells = batch.column("cell").to_pylist()
        cut = cells.index(last.as_py())
        if cut and sum(b.num_rows for b in held) + cut >= SHARE:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows ``cell, longest, from_end, share, crossed, word, n`` that are sorted by ``cell``."""
    for table in _whole_cells(batches):
        words, counts = table.column("word").to_pylist(), table.column("n").to_numpy()
        # The cells are sorted, so their codes ascend.
        cells = table.column("cell").combine_chunks().dictionary_encode().indices.to_numpy()
        columns = [table.column(name).to_numpy() for name in ("longest", "from_end", "share")]
        crossed = table.column("crossed").to_numpy()
        starts = range(0, len(words), BLOCK)
        blocks: dict[int, _Block] = {}

        def block(start: int) -> _Block:
            if start not in blocks:
                rows = slice(start, start + BLOCK)
                blocks[start] = _Block(words[rows], cells[rows], *(column[rows] for column in columns))
            return blocks[start]

        for start in starts:
            end_cell = cells[min(start + BLOCK, len(words)) - 1]
            for later in range(start, len(words), BLOCK):
                if cells[later] > end_cell:
                    break
                i, j = block(start).near(block(later))
                i, j = i + start, j + later
                # In a cell of two shares, pairs within one share come from that share's own cell.
                once = (i < j) & (~crossed[i] | (columns[2][i] != columns[2][j]))
                i, j = i[once], j[once]
                if len(i):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([words[x] for x in i]),
                            pa.array(counts[i]),
                            pa.array([words[x] for x in j]),
                            pa.array(counts[j]),
                        ],
                        names=["word", "n", "near", "near_n"],
                    )
            blocks.pop(start, None)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of near words once; ``counts`` has ``word, n``, each word once."""
    length = F.length("word")
    # As the longer word of a pair or one of two equally long ones, and as the shorter one; by its start and by its end.
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end")
    entries = counts.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest")).select("*", sides)
    half = F.floor(F.col("longest") / 2).cast("int")
    stem = F.when(F.col("from_end"), F.expr("right(word, longest div 2)")).otherwise(F.substring("word", F.lit(1), half))
    entries = entries.select("*", stem.alias("stem"))
    keys = ["longest", "from_end", "stem"]
    crowded = entries.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares")).where("shares > 1")
    placed = join_small(entries, crowded, keys, "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    placed = placed.withColumn("share", F.pmod(F.xxhash64("word"), F.col("shares")))
    met = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("other"))
    one, two = F.least("share", "other"), F.greatest("share", "other")
    cell = F.concat_ws(":", "longest", "from_end", one, two, "stem").alias("cell")
    met = met.select(cell, "longest", "from_end", "share", (one != two).alias("crossed"), "word", "n")
    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare, "word string, n long, near string, near_n long")


def spelling_variants(spark: SparkSession, words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each frequent word; ``words`` has one row for each occurrence."""
    root = scratch_path(spark, "spelling")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    counts = written(frequent_words(words), "counts")
    pairs = written(near_words(counts), "pairs")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    judged = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    judged = judged.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    judged = written(judged, "forms")

    # Each round doubles the steps taken; a form is more frequent than its word, so there are few.
    roots = written(judged.where("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    for round_number in range(1, 64):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = written(moved, f"roots-{round_number}")
    found = counts.join(judged, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")

"""Words and word shingles of whole texts, computed one text at a time.

A word is a maximal run of bytes other than ASCII white space (space, tab,
newline, vertical tab, form feed, carriage return); ``bytes.split`` finds
exactly those runs in UTF-8.  Shingles are windows of five words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
#: Random odd multipliers, one for each word of a shingle.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)
#: A worker forgets the words it has hashed once it knows this many.
_REMEMBERED_WORDS = 100_000
#: Texts are handed on in slices of about this many bytes, so that a batch of long texts stays small.
_SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about 16 MB at most."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = max(1, int(_SLICE_BYTES * batch.num_rows / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class _WordHashes(dict):
    """64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of every word, in order."""
    if len(_word_hashes) > _REMEMBERED_WORDS:
        _word_hashes.clear()
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each window of five words; none for shorter texts."""
    count = len(hashes) - SHINGLE_WORDS + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count] * _MULTIPLIERS[0]
    for i in range(1, SHINGLE_WORDS):
        total += hashes[i : i + count] * _MULTIPLIERS[i]
    return _mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, with A-Z lower-cased.

    A text of one to four words has its whole word sequence as its only
    shingle; a null text or one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    if len(words) < SHINGLE_WORDS:
        # The length goes in as well: a shorter sequence never equals a padded one.
        padded = np.full(SHINGLE_WORDS, len(words), np.uint64)
        padded[: len(words)] = hashes
        return window_hashes(padded)
    return np.unique(window_hashes(hashes))


def repeated_window_words(hashes: np.ndarray) -> int:
    """How many words lie in a five-word window that occurs at least twice in the text."""
    windows = window_hashes(hashes)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    # A word is covered when a repeated window starts at it or up to four words before it.
    covered = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(twice)
    for i in range(SHINGLE_WORDS):
        covered[starts + i] = True
    return int(covered.sum())

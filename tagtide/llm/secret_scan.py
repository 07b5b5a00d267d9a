"""Find secrets in texts: keywords first, patterns only where one was found, checksums last.

One Aho-Corasick automaton looks for the keywords that secrets begin with,
in lower case.  At each hit the kind's pattern is tried at that very place.
Tokens that carry a checksum count only if it is right.  Long hexadecimal
runs begin with no keyword and are found by their pattern alone.

Null and empty texts hold no secrets.  Offsets count code points.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagtide.llm.words import slices

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "xprv")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_GITHUB = re.compile(r"gh[opsur]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_XPRV = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])")

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_matches(body: str, check: str) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    value = 0
    for character in check:
        value = value * 62 + _BASE62.index(character)
    return value == zlib.crc32(body.encode())


def base58_matches(text: str) -> bool:
    """Whether a base-58 string's last four bytes are the double SHA-256 of those before."""
    value = 0
    for character in text:
        value = value * 58 + _BASE58.index(character)
    data = value.to_bytes(82, "big") if value < 1 << 656 else b""
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:] and bool(data)


#: For each kind: its keywords in lower case, its pattern, and what a match must also fulfil.
RULES = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), _ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (("akia",), _ACCESS, lambda m: len(m[0]) >= 18),
    "github": (("gho_", "ghp_", "ghs_", "ghu_", "ghr_"), _GITHUB, lambda m: crc_matches(m[1], m[2])),
    "npm": (("npm_",), _NPM, lambda m: crc_matches(m[1], m[2])),
    "xprv": (("xprv",), _XPRV, lambda m: base58_matches(m[0])),
}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _, _) in RULES.items():
        for word in keywords:
            found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


_keywords = _automaton()


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of each secret, by start and then in the order of ``KINDS``.

    Matches of one kind never overlap: the leftmost counts, also when it then
    turns out to be too short.
    """
    if not text:
        return []
    spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    # Only A-Z change, so offsets stay.
    folded = text.encode().lower().decode()
    free = dict.fromkeys(RULES, 0)
    # Hits come by their ends; keywords of one kind that overlap must be tried by their starts.
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in _keywords.iter(folded))
    for start, kind in hits:
        _, pattern, holds = RULES[kind]
        if start >= free[kind] and (match := pattern.match(text, start)):
            free[kind] = match.end()
            if holds(match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets``: the spans of each document's secrets as ``start, end, kind``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(names, s)) for s in find_secrets(t)] for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "secrets"])

    names = ("start", "end", "kind")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    span = T.StructType().add("start", "long").add("end", "long").add("kind", "string")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("secrets", T.ArrayType(span))])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)

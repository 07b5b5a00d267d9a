"""Byte-level BPE encoding and decoding with a sentencepiece model made from the ranks.

The vocabulary is a list of byte strings with ranks.  Each byte is mapped to
one printable character, so every entry becomes a piece of text, scored by
its negative rank; with identity normalisation, sentencepiece's merges are
then those of the ranks.  Texts are cut into pre-tokens by a pattern, each
pre-token is encoded by itself, and decoding maps ids back to bytes.

Null and empty texts have no tokens.  Whole texts are encoded, however long.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagtide.llm.words import slices

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker forgets the pre-tokens it has encoded once it knows this many.
_REMEMBERED = 100_000
_LONGEST_REMEMBERED = 64

#: One printable character for each byte; none is white space or has a meaning to sentencepiece.
BYTE_CHARACTERS = "".join(chr(0x4E00 + b) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """Byte strings in the order of their ranks, from the driver's own file of lines ``base64 rank``."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One field in protocol buffers' wire format: an integer, a float or a string of bytes."""
    if isinstance(payload, float):
        return _varint(number << 3 | 5) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return _varint(number << 3) + _varint(payload)
    return _varint(number << 3 | 2) + _varint(len(payload)) + payload


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    The unknown piece that the format asks for comes last, after all ranks.
    """
    bpe, unknown = 2, 2
    pieces = [_field(1, byte_text(token).encode()) + _field(2, -float(rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # Identity normalisation: no prefix space, all white space kept, and no escape for it.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


def byte_text(data: bytes) -> str:
    """The data with each byte as its character."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


class Codec:
    """Encodes texts to ids, kept as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = PATTERN) -> None:
        self._pieces = regex.compile(pattern)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._tokens = np.array(tokens, object)
        # A pre-token that is a token itself is that token.
        self._vocabulary = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        for piece, ids in zip(pieces, self._model.encode([byte_text(p.encode()) for p in pieces], num_threads=1)):
            whole = self._vocabulary.get(piece.encode())
            self._known[piece] = whole or np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        pieces = self._pieces.findall(text or "")
        new = set(pieces).difference(self._known)
        if new:
            self._learn(list(new))
        ids = b"".join(map(self._known.__getitem__, pieces))
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        elif new:
            for piece in new:
                if len(piece) > _LONGEST_REMEMBERED:
                    del self._known[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self._tokens[np.frombuffer(ids, "<u4")].tolist())


_codecs: dict[str, Codec] = {}


def codec_of(tokens: list[bytes], model: bytes, pattern: str = PATTERN) -> Codec:
    """The worker's own codec for a model, made when first asked for."""
    key = hashlib.sha256(model + pattern.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(tokens, model, pattern)
    return _codecs[key]


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN, digests: bool = False) -> DataFrame:
    """``doc_id, n_tokens`` of each document with its ``ids`` (little-endian unsigned 32-bit integers).

    With ``digests``, the ids are decoded again, and SHA-256 digests of the
    ids and of the decoded bytes take the place of the ids.
    """
    # The vocabulary's size doesn't depend on the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((tokens, sentencepiece_model(tokens), pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(*shared.value)
        for batch in slices(batches):
            # One text at a time becomes a Python string, so a batch of long texts is held only once.
            coded = [codec.encode(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([len(ids) // 4 for ids in coded], pa.int64())]
            if digests:
                columns.append(pa.array([hashlib.sha256(ids).hexdigest() for ids in coded], pa.string()))
                columns.append(pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in coded], pa.string()))
            else:
                columns.append(pa.array(coded, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    results = [("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())] if digests else [("ids", T.BinaryType())]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType())])
    for name, kind in results:
        schema = schema.add(name, kind)
    return docs.select("doc_id", "text").mapInArrow(encode, schema)

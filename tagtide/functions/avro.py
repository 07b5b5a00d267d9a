"""Single Avro datums in binary columns: the archive's legacy per-column layout.

``timestamp`` holds one datum of the union ``["long", "null"]`` and
``hashtags`` one datum of ``[{"type": "array", "items": ["string", "null"]},
"null"]``.  A null value is stored as a null column value.

Encoding is built from Spark SQL expressions: zigzag varints are assembled
as hex text with higher-order functions and turned into bytes with
``unhex``, so it runs on the JVM inside the scan stage.  Decoding walks
Avro's block structure (item counts, optional byte sizes, per-item union
branches), which Spark SQL cannot express; without the ``spark-avro``
package's ``from_avro`` it runs as a vectorised pandas UDF over Arrow
batches, one small per-value parser.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions import ship_by_value


def _zigzag_sql(v: str) -> str:
    return f"(shiftleft(CAST({v} AS BIGINT), 1) ^ shiftright(CAST({v} AS BIGINT), 63))"


def _varint_hex_sql(z: str) -> str:
    """Hex text of the unsigned LEB128 varint of the 64-bit pattern ``z``.

    Byte i carries bits 7i..7i+6 and has its high bit set when any higher
    bit is set; bytes after the first are kept only while bits remain.
    """
    more = f"(i < 9 AND shiftrightunsigned({z}, 7 * (i + 1)) != 0)"
    byte = f"((shiftrightunsigned({z}, 7 * i) & 127) | IF({more}, 128, 0))"
    keep = f"(i = 0 OR shiftrightunsigned({z}, 7 * i) != 0)"
    return f"array_join(transform(filter(sequence(0, 9), i -> {keep}), i -> lpad(hex({byte}), 2, '0')), '')"


def encode_long_datum(col: str) -> Column:
    """Branch 0 of ``["long", "null"]`` followed by the zigzag varint; null stays null."""
    return F.expr(f"IF({col} IS NULL, NULL, unhex(concat('00', {_varint_hex_sql(_zigzag_sql(col))})))")


def encode_tag_list_datum(col: str) -> Column:
    """Branch 0, then one block (count, items) for a non-empty list, then the 0 terminator."""
    item = (
        "IF(x IS NULL, '02', concat('00', "
        + _varint_hex_sql(_zigzag_sql("octet_length(x)"))
        + ", hex(encode(x, 'UTF-8'))))"
    )
    block = f"concat({_varint_hex_sql(_zigzag_sql(f'size({col})'))}, array_join(transform({col}, x -> {item}), ''))"
    return F.expr(
        f"IF({col} IS NULL, NULL, unhex(concat('00', IF(size({col}) = 0, '', {block}), '00')))"
    )


class _Malformed(ValueError):
    pass


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    raw = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise _Malformed
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    if raw >= 1 << 64:
        raise _Malformed
    return (raw >> 1) ^ -(raw & 1), pos


def decode_long(buf: bytes | None) -> int | None:
    """Value of one ``["long", "null"]`` datum, or None when null or not exactly one datum."""
    if buf is None:
        return None
    try:
        branch, pos = _varint(buf, 0)
        if branch != 0:
            return None
        value, pos = _varint(buf, pos)
    except _Malformed:
        return None
    return value if pos == len(buf) else None


def decode_tag_list(buf: bytes | None) -> list[str | None] | None:
    """Items of one ``[array<[string, null]>, null]`` datum, or None when null or malformed."""
    if buf is None:
        return None
    try:
        branch, pos = _varint(buf, 0)
        if branch != 0:
            return None
        items: list[str | None] = []
        while True:
            count, pos = _varint(buf, pos)
            if count == 0:
                break
            if count < 0:
                count = -count
                _, pos = _varint(buf, pos)
            for _ in range(count):
                kind, pos = _varint(buf, pos)
                if kind == 1:
                    items.append(None)
                    continue
                if kind != 0:
                    return None
                size, pos = _varint(buf, pos)
                if size < 0 or pos + size > len(buf):
                    return None
                items.append(bytes(buf[pos : pos + size]).decode("utf-8"))
                pos += size
    except (_Malformed, UnicodeDecodeError):
        return None
    return items if pos == len(buf) else None


_RECORD = T.StructType(
    [T.StructField("timestamp", T.LongType()), T.StructField("hashtags", T.ArrayType(T.StringType()))]
)


@F.pandas_udf(_RECORD)
def _decode_columns(ts: pd.Series, tags: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "timestamp": pd.array([decode_long(b) for b in ts], dtype="Int64"),
            "hashtags": [decode_tag_list(b) for b in tags],
        }
    )


def decode_legacy_columns(ts_col: str = "timestamp", tags_col: str = "hashtags") -> list[Column]:
    """Typed ``timestamp, hashtags`` columns from the legacy encoded pair."""
    rec = _decode_columns(F.col(ts_col), F.col(tags_col))
    return [rec.getField("timestamp").alias("timestamp"), rec.getField("hashtags").alias("hashtags")]


ship_by_value(__name__)

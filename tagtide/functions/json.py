"""JSON decoding of feed lines and topic payloads with Spark's built-ins.

A strict parse tells whether the text is one whole JSON object;
``json_object_keys`` lists its top-level keys (so ``{"delete": null}`` is
told apart from a missing key); and ``from_json`` with a narrow schema
extracts the few fields the jobs use.  ``from_json`` is permissive per field:
a field of the wrong JSON type becomes null without nulling its neighbours,
and a string field given a number keeps the number, as the JSON reader writes it.
``message_fields`` keeps numbers exactly as they are in the payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a raw post that the producer reads.  Hashtag entries are kept as
# raw JSON text so that a list of non-objects is still recognised as a list.
POST_FIELDS_DDL = (
    "id bigint, lang string, text string, timestamp_ms string, "
    "entities struct<hashtags: array<string>>"
)

# The wire message exchanged through the topic.
MESSAGE_DDL = "timestamp string, hashtags array<string>"

# The pieces of a JSON text: strings, numbers and what lies between them.
_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
# A number with a fraction or an exponent, or a negative zero; the JSON reader writes such numbers in its own way.
_REWRITTEN_NUMBER = r"[\[,:\s](-?[0-9]+[.eE]|-0)"

# An optionally signed decimal integer with surrounding white space.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text_to_long(text: str | Column) -> Column:
    """Parse text holding an optionally signed 64-bit integer; anything else gives null."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("long"))


def is_one_value(value: str | Column) -> Column:
    """Whether the text is exactly one valid JSON value.

    Spark's JSON readers stop after the first complete value and so miss what
    follows it.  Here the text is read as the first of two list elements: any
    other text after the value breaks the list or changes its length.
    """
    listed = F.from_json(
        F.concat(F.lit("["), _col(value), F.lit(",0]")),
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.coalesce((F.size(listed) == 2) & (listed[1] == "0"), F.lit(False))


def top_level_keys(value: str | Column) -> Column:
    """Array of top-level keys, or null when the text is not one JSON object."""
    return F.when(is_one_value(value), F.json_object_keys(_col(value)))


def has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def line_kind(value: str | Column, keys: Column | None = None) -> Column:
    """Classify one feed line: blank, malformed, delete, post or notice."""
    value = _col(value)
    keys = top_level_keys(value) if keys is None else keys
    return (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("blank"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(has_key(keys, "delete"), F.lit("delete"))
        .when(has_key(keys, "text"), F.lit("post"))
        .otherwise(F.lit("notice"))
    )


def post_fields(value: str | Column) -> Column:
    """Struct of the post fields the jobs use, parsed permissively."""
    return F.from_json(_col(value), POST_FIELDS_DDL)


def tag_texts(raw_entries: Column) -> Column:
    """``text`` of each raw hashtag entry, in order; null where absent or null."""
    return F.transform(raw_entries, lambda e: F.from_json(e, "text string").getField("text"))


def message_fields(text: str | Column) -> Column:
    """Struct of a message's fields as text, from one JSON object; numbers stay as they are written."""
    text = _col(text)
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    quoted = F.transform(pieces, lambda p: F.when(p.rlike("^[-0-9]"), F.concat(F.lit('"'), p, F.lit('"'))).otherwise(p))
    return F.from_json(F.when(text.rlike(_REWRITTEN_NUMBER), F.array_join(quoted, "")).otherwise(text), MESSAGE_DDL)


def message_payload_text(value: str | Column) -> Column:
    """Payload bytes as text, or null when null, empty or not valid UTF-8."""
    value = _col(value)
    text = value.cast("string")
    return F.when(value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text), text)


def decode_message(value: str | Column) -> Column:
    """Struct ``(timestamp long, hashtags array<string>)`` decoded from a topic payload.

    Unreadable payloads (null, empty, invalid UTF-8, not a JSON object) give a
    struct of nulls, never a dropped row.  The timestamp may be a JSON string
    or number; its text must be a 64-bit integer.  Hashtag elements that are
    numbers keep their JSON text; null elements are kept.
    """
    text = message_payload_text(value)
    parsed = F.when(top_level_keys(text).isNotNull(), message_fields(text))
    return F.struct(
        integer_text_to_long(parsed.getField("timestamp")).alias("timestamp"),
        parsed.getField("hashtags").alias("hashtags"),
    )


def encode_message(timestamp: str | Column, hashtags: str | Column) -> Column:
    """UTF-8 JSON ``{"timestamp", "hashtags"}`` with nulls written out, as binary."""
    body = F.to_json(
        F.struct(_col(timestamp).cast("string").alias("timestamp"), _col(hashtags).alias("hashtags")),
        {"ignoreNullFields": "false"},
    )
    return body.cast("binary")

"""Format conversations for training, with spans for what the model should learn to write.

Turns are marked by control strings, which begin with ``<|``.  Where a text
holds such a string itself, a backslash goes between its first two characters
(one more if there are some already), so no text can end its turn or begin
another, and the original can be read back exactly.

Rows are taken by turn, then role and text where turns repeat; null turns come
first, and null roles and texts count as empty.  An empty table gives no
conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagtide.llm.template import compile_template
from tagtide.llm.words import slices

TURNS_TEMPLATE = """{% for message in messages %}<|im_start|>{{ escape_role(message.role) }}
{% if message.role == "assistant" %}{% generation %}{{ escape(message.text) }}{% endgeneration %}\
{% else %}{{ escape(message.text) }}{% endif %}<|im_end|>
{% endfor %}"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at its line's end, so line ends in it are written as percent codes."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def format_conversations(rows: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """``conv_id, formatted, learned``: each conversation's text, and the spans under the loss mask.

    ``rows`` has ``conv_id, turn, role, text``.
    """

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "escape_role": escape_role})
        messages = (message for batch in slices(batches) for message in batch.to_pylist())
        done, size = [], 0
        for conv_id, turns in groupby(messages, key=lambda message: message["conv_id"]):
            turns = ({"role": m["role"] or "", "text": m["text"] or ""} for m in turns)
            formatted, spans = render({"messages": turns})
            learned = [{"start": start, "end": end} for start, end in spans]
            done.append({"conv_id": conv_id, "formatted": formatted, "learned": learned})
            size += len(formatted)
            if size > 8 << 20:
                yield pa.RecordBatch.from_pylist(done, kinds)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, kinds)

    span = T.StructType().add("start", "long").add("end", "long")
    schema = T.StructType([rows.schema["conv_id"]]).add("formatted", "string").add("learned", T.ArrayType(span))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", spans)])
    ordered = rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render_all, schema)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation formatted by ``TURNS_TEMPLATE``."""
    turns = [turn.removeprefix("<|im_start|>").split("\n", 1) for turn in formatted.split("<|im_end|>\n")[:-1]]
    return [(unescape_role(role), unescape(text)) for role, text in turns]


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and report on them from what was written: turns, learned text and sizes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "formatted"):
            found = []
            for row in batch.to_pylist():
                turns = read_back(row["formatted"])
                learned = "".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["learned"])
                every = "".join(f"{role}\n{text}\n" for role, text in turns)
                sums = [hashlib.sha256(text.encode()).hexdigest() for text in (every, learned)]
                found.append((row["conv_id"], len(turns), sums[0], len(learned), sums[1], len(row["formatted"])))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=schema.names)

    schema = T.StructType([rows.schema["conv_id"]]).add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    return format_conversations(rows).mapInArrow(digest, schema)

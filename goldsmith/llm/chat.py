"""Format conversations for training, with a mask over what the model should learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.llm.chat_template import compile_template

#: Each turn stands between <s> and </s>: its role, a marker, its text.
TEMPLATE = (
    "{% for turn in messages %}<s>{{ turn.role | protect }}"
    "{% if turn.role == 'assistant' %}[/INST]{% generation %}{{ turn.text | protect }}{% endgeneration %}"
    "{% else %}[INST]{{ turn.text | protect }}{% endif %}</s>{% endfor %}")

_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\])")
_PROTECTED = re.compile(r"([<\[]\\*)\\(?=/?s>|/?INST\])")
_TURN = re.compile(r"<s>(.*?)(\[/?INST\])(.*?)</s>", re.S)


def protect(text: str | None) -> str:
    """Control strings inside a text get a backslash, and one more if they had any."""
    return _CONTROL.sub(r"\1\2\\", text or "")


def unprotect(text: str) -> str:
    return _PROTECTED.sub(r"\1", text)


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("text", pa.string()),
                        ("learn", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _format(template: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"protect": protect})
        done, size, current, messages = [], 0, None, None

        def finished():
            text, spans = render(messages=messages)
            done.append((current, text, [{"start": a, "end": b} for a, b in spans]))
            return len(text)

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FORMATTED)], schema=_FORMATTED)

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if messages is None or conv != current:
                    size += finished() if messages is not None else 0
                    current, messages = conv, []
                messages.append({"role": role or "", "text": text or ""})
                if size > 1 << 22:
                    yield batch_of(done)
                    done, size = [], 0
        if messages is not None:
            finished()
        if done:
            yield batch_of(done)
    return run


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row for each conversation: conv_id, text, and ``learn``, the spans to learn.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by turn,
    null first, then by role and text. Null roles and texts are empty. Repeated rows are turns of
    their own, and rows without conv_id make up one conversation. A task holds
    one conversation at a time. Other columns are ignored.
    """
    cast = lambda c, t: F.col(c).cast(t).alias(c)
    return (turns.select(cast("conv_id", "long"), "turn", cast("role", "string"), cast("text", "string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template), "conv_id long, text string, learn array<struct<start: long, end: long>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a text that ``TEMPLATE`` formatted."""
    return [(unprotect(role), unprotect(body)) for role, _, body in _TURN.findall(text)]


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learn"))):
            turns = read_turns(text)
            learned = "".join(unprotect(text[s["start"]:s["end"]]) for s in spans)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DIGESTS)], schema=_DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns and learned text by length and SHA-256."""
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

"""Format conversations as marked-up training text.

A turn's content is a list of typed parts.  A visitor turns each part into
text: text parts are escaped, and images, audio and documents become ordered
placeholders, with a reference to the attachment and the number of tokens it
takes once expanded.  The assistant's texts are what a model learns from;
their places are kept as spans.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "### {role}: "
END = " </turn>\n"
#: Strings that steer the template.  Inside texts a backslash goes before them, and before backslashes that lead to one.
_CONTROL = re.compile(r"(\\*)(###|</turn>|<\|(?:image|audio|document):)")
_PLACEHOLDER = re.compile(r"(\\*)<\|(?:image|audio|document):(\d+)\|>")
_ESCAPED = re.compile(r"(\\+)(###|</turn>|<\|(?:image|audio|document):)")

PART = "struct<type:string,text:string,uri:string,tokens:long>"


def escape(text: str) -> str:
    """Make control strings in a text plain text; ``unescape`` gives the text back."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def before_placeholder(text: str) -> str:
    """An escaped text with the backslashes at its end doubled: an even number of them leaves a placeholder in force."""
    plain = text.rstrip("\\")
    return plain + text[len(plain):] * 2


def read_parts(content: str) -> list[str | int]:
    """The texts of a turn's content and the numbers of its attachments, in order."""
    parts, start = [], 0
    for found in _PLACEHOLDER.finditer(content):
        if len(found[1]) % 2 == 0:
            parts += [unescape(content[start:found.start()]) + found[1][::2], int(found[2])]
            start = found.end()
    return [part for part in [*parts, unescape(content[start:])] if part != ""]


class Attachment(NamedTuple):
    """A part that is not text: its place among the turn's attachments, kind, address and tokens."""

    number: int
    kind: str
    uri: str | None
    tokens: int


class PartVisitor:
    """Flatten typed parts into text, one method for each type of part."""

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        method = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown type of part: {part['type']!r}")
        return method(part)

    def visit_text(self, part: dict) -> str:
        return part.get("text") or ""

    def _attach(self, kind: str, part: dict) -> str:
        item = Attachment(len(self.attachments), kind, part.get("uri"), part.get("tokens") or 0)
        self.attachments.append(item)
        return f"<|{kind}:{item.number}|>"

    def visit_image(self, part: dict) -> str:
        return self._attach("image", part)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part)

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part)


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[Attachment]]:
    """A turn's markup, where its content starts and ends in it, and its attachments.

    Neighbouring texts are joined before they are escaped, so a control
    string made up of two parts is caught too.
    """
    visitor, content, plain = PartVisitor(), [], ""
    for part in parts or []:
        known = len(visitor.attachments)
        text = visitor.visit(part)
        if len(visitor.attachments) == known:
            plain += text
        else:
            content += [before_placeholder(escape(plain)), text]
            plain = ""
    body = "".join([*content, escape(plain)])
    head = TURN.format(role=json.dumps(role or "", ensure_ascii=False)[1:-1].replace(":", "\\u003a"))
    return head + body + END, len(head), len(head) + len(body), visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; attachments stay as placeholders."""
    role, content = formatted.removeprefix("### ").removesuffix(END).split(": ", 1)
    return json.loads(f'"{role}"'), unescape(content)


def text_part(text: Column | str) -> Column:
    """A column with one text part, for conversations of plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("tokens")))


FORMATTED = ("formatted string, content_start int, content_end int, expanded_tokens long, "
             "attachments array<struct<number:int,kind:string,uri:string,tokens:long>>")


def _format(roles: pa.Array, parts: pa.Array) -> pa.Array:
    rows = [format_turn(role, part) for role, part in zip(roles.to_pylist(), parts.to_pylist())]
    attachment = pa.struct({"number": pa.int32(), "kind": pa.string(), "uri": pa.string(), "tokens": pa.int64()})
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
         pa.array([r[2] for r in rows], pa.int32()), pa.array([sum(a.tokens for a in r[3]) for r in rows], pa.int64()),
         pa.array([[a._asdict() for a in r[3]] for r in rows], pa.list_(attachment))],
        names=["formatted", "content_start", "content_end", "expanded_tokens", "attachments"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each turn of conversations (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns one row per turn with ``formatted`` and its ``attachments``,
    ``expanded_tokens``, and whether a model learns from its content
    (``learned``: the assistant's turns), which lies from ``content_start`` to
    ``content_end``.  A conversation's text is its turns in order, put end to
    end.  A turn stays a row of its own so that no conversation is too long
    for a task.  A NULL role is empty, NULL parts are no content.
    """
    return turns.select("conv_id", "turn", F.arrow_udf(_format, FORMATTED)("role", "parts").alias("made"),
                        (F.coalesce("role", F.lit("")) == "assistant").alias("learned")) \
        .select("conv_id", "turn", "learned", "made.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digest formatted conversations, turn by turn as they stream through a task.

    One row per ``conv_id``, a NULL one included: ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline of each turn), ``loss_chars``
    and ``loss_sha256`` (all text that a model learns from) and
    ``formatted_chars``.  Turns with equal or NULL numbers all count, NULL
    numbers first, equal ones ordered by their formatted text.
    """
    import hashlib

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, state = object(), [], None

        def rows():
            columns = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        def close():
            if state:
                n, turns, chars, loss, length = state
                done.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), length))

        for batch in batches:
            for conv_id, text, learned, start, end in zip(*[column.to_pylist() for column in batch.columns]):
                if state is None or conv_id != now:
                    close()
                    now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                if learned:
                    target = unescape(text[start:end])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(text)
            if len(done) >= 5000:
                yield rows()
                done.clear()
        close()
        if done:
            yield rows()

    return (
        formatted.select(F.col("conv_id").cast("long"), "turn", "formatted", "learned", "content_start", "content_end")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "learned", "content_start", "content_end")
        .mapInArrow(digests, schema)
    )

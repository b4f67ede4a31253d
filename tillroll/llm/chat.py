"""Formatting conversations for training from a declarative template.

A finite-state machine over roles checks the order of turns. Every turn becomes
three text segments (opening, text, closing), each with a flag that says whether
the loss covers it. Control strings inside texts are escaped, so a formatted
conversation can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id long, part long, text string, loss boolean, expected boolean"
# Segments handed to Spark at a time.
_BATCH_CHARS = 4_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow each other, and which are learnt.

    ``follows`` is the state machine: the state is the role of the last turn,
    or the empty string at the start.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    control: str = "<|"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escape(self, text: str) -> str:
        """No control string is left in the result; :meth:`unescape` gives the text back."""
        return text.replace("\\", "\\\\").replace(self.control, self.control[0] + "\\" + self.control[1:])

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's segments, each with its loss flag."""
        role_line = self.escape(role).replace("\n", "\\n")
        return [
            (self.opening.format(role=role_line), False),
            (self.escape(text), role in self.learnt),
            (self.closing, False),
        ]

    def role_of(self, opening: str) -> str:
        """The role in an opening segment."""
        before, after = self.opening.split("{role}")
        line = opening[len(before) : len(opening) - len(after)]
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line, flags=re.DOTALL)


def format_conversations(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """All segments of all conversations: conv_id, part (their order), text, loss, expected.

    ``conversations`` has the columns conv_id, turn, role and text. Turns are
    taken in order of turn, then role and text; null roles and texts are empty,
    null turns come first, and rows with a null conv_id are one conversation.
    ``expected`` is false for a turn that the state machine doesn't allow there;
    such turns are formatted all the same. Repeated rows are repeated turns.

    A conversation is one ordered text, so one task reads it, turn by turn and
    with no more than a few turns in memory.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation: object = formatted  # no conversation yet; None is one
        state, part = "", 0
        for batch in batches:
            out, chars = [], 0
            for conv_id, role, text in zip(*(batch.column(i) for i in (0, 2, 3))):
                conv_id, role, text = conv_id.as_py(), role.as_py() or "", text.as_py() or ""
                if conv_id != conversation:
                    conversation, state, part = conv_id, "", 0
                expected = role in template.follows.get(state, ())
                for segment, loss in template.segments(role, text):
                    out.append((conv_id, part, segment, loss, expected))
                    part, chars = part + 1, chars + len(segment)
                state = role
                if chars > _BATCH_CHARS:
                    yield _batch(out, _SEGMENTS)
                    out, chars = [], 0
            yield _batch(out, _SEGMENTS)

    return ordered.select("conv_id", "turn", "role", "text").mapInArrow(formatted, SEGMENT_SCHEMA)


def read_back(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """What formatted conversations say, with checksums: one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss flag,
    ``formatted_chars`` the formatted text; ``valid`` says that every turn was
    expected. A checksum runs over its text in order, so one task reads a
    conversation, segment by segment.
    """
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for conv_id, part, text, loss, expected in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or part == 0:
                    if current:
                        out.append(current.row())
                    current = _Digest(conv_id)
                current.add(part % 3, text, loss, expected, template)
            yield _batch(out, _DIGESTS)
        if current:
            yield _batch([current.row()], _DIGESTS)

    return ordered.select("conv_id", "part", "text", "loss", "expected").mapInArrow(
        summed,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean",
    )


class _Digest:
    """Running checksums of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars, self.valid = conv_id, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, kind: int, text: str, loss: bool, expected: bool, template: ChatTemplate) -> None:
        self.chars += len(text)
        self.valid &= expected
        if kind == 0:
            self.turns += 1
            self.all.update(f"{template.role_of(text)}\n".encode())
        plain = template.unescape(text) if kind == 1 else text
        if kind == 1:
            self.all.update(f"{plain}\n".encode())
        if loss:
            self.loss.update(plain.encode())
            self.loss_chars += len(plain)

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.valid,
        )


_SEGMENTS = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("expected", pa.bool_())]
)
_DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_()),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

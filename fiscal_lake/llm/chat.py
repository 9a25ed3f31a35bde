"""Chat formatting that can be read back exactly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
#: What the parser acts on; a backslash before any of these makes it ordinary text.
CONTROL = re.compile(r"\\|###|</turn>")
ESCAPED = re.compile(r"\\(\\|###|</turn>)")
TOKEN = re.compile(r"\\(?:\\|###|</turn>)|###|</turn>")

#: In a role a colon is written as a backslash and a c.
ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
ROLE_ESCAPED = re.compile(r"\\(\\|###|</turn>|c)")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def escape_role(role: str) -> str:
    return ROLE_CONTROL.sub(lambda found: "\\c" if found[0] == ":" else "\\" + found[0], role)


def unescape_role(role: str) -> str:
    return ROLE_ESCAPED.sub(lambda found: ":" if found[1] == "c" else found[1], role)


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """Turns of a formatted conversation and where their texts lie; None if it isn't well formed.

    conversation = turn*; turn = "### " role ": " text "</turn>" newline
    """
    turns, places, at = [], [], 0
    while at < len(formatted):
        if not formatted.startswith(OPEN, at):
            return None
        role_end = formatted.find(": ", at)
        if role_end < 0:
            return None
        start = role_end + 2
        end = next((found for found in TOKEN.finditer(formatted, start) if found[0][0] != "\\"), None)
        if end is None or not formatted.startswith(CLOSE, end.start()):
            return None
        turns.append((unescape_role(formatted[at + len(OPEN) : role_end]), unescape(formatted[start : end.start()])))
        places.append((start, end.start()))
        at = end.start() + len(CLOSE)
    return turns, places


def render_turn(role: str, text: str) -> tuple[str, int]:
    """One turn, and where its text starts. The text is escaped only if it doesn't read back as it is."""
    for written in (text, escape(text)):
        for name in (role, escape_role(role)):
            turn = f"{OPEN}{name}: {written}{CLOSE}"
            read = parse(turn)
            if read and read[0] == [(role, text)]:
                return turn, read[1][0][0]
    raise ValueError(f"a turn of role {role!r} can't be read back")


def format_conversations(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each conversation (conv_id, turn, role, text) as one text that parses back to its turns.

    Returns (conv_id, formatted, loss_spans): the spans are the code points [start, end) of each text
    of ``trained_role``. Turns are in order of turn, then role and text; repeated rows stay. Null roles
    and texts are empty, rows without conv_id are one conversation, other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        current, parts, spans, size, any_row = None, [], [], 0, False

        def ended(conv_id: int | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array(["".join(parts)]), pa.array([spans], kind)], ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            for conv_id, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text")), strict=True):
                if any_row and conv_id != current:
                    yield ended(current)
                    parts, spans, size = [], [], 0
                current, any_row = conv_id, True
                turn, start = render_turn(role, text)
                if role == trained_role:
                    spans.append({"start": size + start, "end": size + len(turn) - len(CLOSE)})
                parts.append(turn)
                size += len(turn)
        if any_row:
            yield ended(current)

    turns = rows.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        write, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return digests of the turns and of the text under the loss."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns, _ = parse(text)
                trained = "".join(unescape(text[span["start"] : span["end"]]) for span in row["loss_spans"])
                rows.append({
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                    "loss_chars": len(trained),
                    "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
                    "formatted_chars": len(text),
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}))

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

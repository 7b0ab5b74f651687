"""Chat training texts that a deterministic parser reads back to the same turns.

A turn is written as ``### role: text </turn>`` and a line break.  A ``###`` or
``</turn>`` inside a text would be read as markup, so one more backslash goes
before it; reading takes one away.  Texts without them are written as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

_MARKUP = re.compile(r"(\\*)(###|</turn>)")
_HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)
_CLOSE = re.compile(r"(?<!\\)</turn>\n")
_FORMATTED = "conv_id {}, formatted string, loss array<struct<start: long, end: long>>"


def _write(role: str, text: str, escape: bool) -> tuple[str, str, str]:
    name = re.sub(r"([\\:])", r"\\\1", role)
    return f"### {name}: ", _MARKUP.sub(r"\\\1\2", text) if escape else text, " </turn>\n"


def unescape(text: str) -> str:
    """Text of a turn as it was before it was written."""
    return _MARKUP.sub(lambda m: m[1][1:] + m[2], text)


def parse_chat(formatted: str) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or nothing if the text isn't a chat in this form."""
    turns, at = [], 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        close = header and _CLOSE.search(formatted, header.end())
        if not close or close.start() - 1 < header.end():
            return None
        body = formatted[header.end():close.start() - 1]
        if any(not m[1] for m in _MARKUP.finditer(body)):
            return None
        turns.append((re.sub(r"\\(.)", r"\1", header[1], flags=re.S), unescape(body)))
        at = close.end()
    return turns


def format_chat(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The written chat and where the texts of the role to learn from stand in it.

    Each turn is written plainly first and reparsed; one that doesn't come back
    as it was is escaped.  The whole is then parsed and compared once more.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        written = _write(role, text, False)
        if parse_chat("".join(written)) != [(role, text)]:
            written = _write(role, text, True)
        if role == learn:
            spans.append((at + len(written[0]), at + len(written[0]) + len(written[1])))
        parts += written
        at += sum(map(len, written))
    formatted = "".join(parts)
    if parse_chat(formatted) != turns:
        raise ValueError(f"a chat of {len(turns)} turns doesn't read back as it was")
    return formatted, spans


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation as one training text, with the spans that count towards the loss.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Rows are taken in order of turn, then role and text, nulls first; repeated
    rows stay.  Null roles and texts are empty.  Returns conv_id, formatted and
    loss (code points, end exclusive).  A conversation must fit in memory, as
    it becomes one text.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    rows = rows.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [format_chat([(role or "", text or "") for role, text in zip(*x)]) for x in zip(frame.roles, frame.texts)]
            yield pd.DataFrame({"conv_id": frame.conv_id, "formatted": [x for x, _ in done], "loss": [[{"start": a, "end": b} for a, b in x] for _, x in done]})

    return rows.mapInPandas(write, _FORMATTED.format(turns.schema["conv_id"].dataType.simpleString()))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of the turns and of the texts under the loss mask, recovered from formatted chats."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, formatted, loss in zip(frame.conv_id, frame.formatted, frame.loss):
                turns = parse_chat(formatted) or []
                learnt = "".join(unescape(formatted[x["start"]:x["end"]]) for x in loss)
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                rows.append((conv, len(turns), digest.hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

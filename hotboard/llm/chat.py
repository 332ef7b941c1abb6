"""Formatting conversations for training, checked by parsing the result.

A turn becomes ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  A deterministic parser
reads the rendered turn back; where it recovers anything but the source, the
control strings inside the role and the text are escaped and the turn is
rendered anew.  Escaping turns ``<|`` into ``<\\|``, ``<\\|`` into ``<\\\\|`` and so on;
the parser undoes one step of it, so every text survives.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
# Possessive repeats: a long text leaves no ways back to remember.
TURN = re.compile(r"<\|im_start\|>((?:<\|line\|>|[^<\n]++|<(?!\|))*+)\n((?:[^<]++|<(?!\|))*+)<\|im_end\|>\n")


def escape(text: str) -> str:
    """Control strings made harmless."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """Role and text of each turn and the text's span in ``rendered``; None if
    ``rendered`` is not a sequence of turns."""
    turns, at = [], 0
    while at < len(rendered):
        found = TURN.match(rendered, at)
        if not found:
            return None
        turns.append((unescape(found[1].replace(BREAK, "\n")), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn and the span of its text; escaped only if the parser needs it."""
    for change in (str, escape):
        rendered = f"{START}{change(role).replace("\n", BREAK)}\n{change(text)}{END}\n"
        turns = parse(rendered)
        if turns and [turn[:2] for turn in turns] == [(role, text)]:
            break
    return rendered, *turns[0][2:]


def _rendered(batches):
    for batch in batches:
        roles = [x or "" for x in batch.column("role").to_pylist()]
        texts = [x or "" for x in batch.column("text").to_pylist()]
        rows = [render(*turn) for turn in zip(roles, texts, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array([r[0] for r in rows], pa.string()),
             *(pa.array([r[k] if role == "assistant" else 0 for r, role in zip(rows, roles, strict=True)],
                        pa.int64()) for k in (1, 2))],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as training text: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation is the concatenation of its turns in order of ``turn``, those
    with the same number in order of ``formatted``, so it may be longer than one
    row can hold.  The loss mask covers the texts of
    assistants: characters ``loss_start`` to ``loss_end`` of ``formatted``, empty
    for other roles.  A null role or text counts as empty; repeated rows are
    turns of their own; other columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in conversations.schema}
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _rendered, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, "
                   "loss_start long, loss_end long")


def _digests(batches):
    """Reads sorted turns as a stream, so a conversation may have any length."""
    now, sums, rows = None, None, []

    def close():
        if sums:
            rows.append((now[0], sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]))

    def batch_of_rows():
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for conv, formatted, start, end in zip(*(batch.column(k).to_pylist() for k in (
                "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if now != (conv,):
                close()
                now, sums = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
            loss = unescape(formatted[start:end])
            sums[2] += len(loss)
            sums[3].update(loss.encode())
            sums[4] += len(formatted)
        yield batch_of_rows()
        rows.clear()
    close()
    yield batch_of_rows()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the parser reads back from each formatted conversation: its turns and
    the text under its loss mask, as counts and SHA-256 digests."""
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))

"""Conversations as training text, with a loss flag for every piece of it.

A template says how each role's turn opens and closes and whether its text is
learnt from.  A finite-state machine walks the roles of a conversation in turn
order: after a system turn or an assistant turn a user speaks, after a user the
assistant.  Turns out of order are formatted all the same and are marked.

Template strings inside a text are escaped with a backslash, as is a backslash,
so the output can be read back exactly.

A turn is placed by its number, then role and text; repeated rows are repeated
turns.  NULL texts are empty; NULL roles are written as an empty role, which is
never in order.  Rows with a NULL conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What is written around a turn; {role} stands for its role."""

    opening: str = "### {role}: "
    closing: str = " </turn>\n"
    marks: tuple[str, ...] = ("### ", "</turn>")
    learnt: frozenset[str] = frozenset({"assistant"})
    # The roles that may follow each role; None is the start.
    order: dict = field(default_factory=lambda: {
        None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})


CHAT = Template()
SEGMENTS = "conv_id long, turn_no long, in_order boolean, segments array<struct<text string, loss boolean>>"


def escape(text: str, template: Template = CHAT, *more: str) -> str:
    return re.sub("|".join(map(re.escape, ("\\", *template.marks, *more))), lambda m: "\\" + m[0], text)


def opening(role: str, template: Template = CHAT) -> str:
    """What is written before a turn's text; what follows the role is escaped inside it."""
    before, after = template.opening.split("{role}")
    return before + escape(role, template, after) + after


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted_turns(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn, in order within each conversation: its segments of text with their loss flags.

    Each conversation is read as a stream by one task, so its length is not bounded by memory.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, turn_no = object(), None, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    conv, state, turn_no = row["conv_id"], None, 0
                role, text = row["role"] or "", row["text"] or ""
                learnt = role in template.learnt
                segments = [{"text": opening(role, template), "loss": False},
                            {"text": escape(text, template), "loss": learnt},
                            {"text": template.closing, "loss": False}]
                out.append({"conv_id": conv, "turn_no": turn_no, "in_order": role in template.order.get(state, ()),
                            "segments": segments})
                state, turn_no = role, turn_no + 1
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("in_order", pa.bool_()),
                        ("segments", pa.list_(segment))])
    return (conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(turns, SEGMENTS))


def read_turn(formatted: str, template: Template = CHAT) -> tuple[str, str]:
    """The role and text of one formatted turn."""
    before, after = map(re.escape, template.opening.split("{role}"))
    body = r"((?:[^\\]|\\.)*?)"
    role, text = re.fullmatch(before + body + after + body + re.escape(template.closing), formatted, re.DOTALL).groups()
    return unescape(role), unescape(text)


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read the output of ``formatted_turns`` back: per conversation, digests of its turns and of its learnt text.

    The digests run on from turn to turn, so ``turns`` is read in the order it has been made in.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["turn_no"] == 0:
                    done += [now] if now else []
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted = "".join(part["text"] for part in row["segments"])
                learnt = unescape("".join(part["text"] for part in row["segments"] if part["loss"]))
                now[1] += 1
                now[2].update("".join(f"{part}\n" for part in read_turn(formatted, template)).encode())
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += len(formatted)
                now[6] &= row["in_order"]
            if done:
                yield rows(done)
        if now:
            yield rows([now])

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([
            {"conv_id": c, "n_turns": n, "turns_sha256": t.hexdigest(), "loss_chars": lc, "loss_sha256": lt.hexdigest(),
             "formatted_chars": f, "in_order": o} for c, n, t, lc, lt, f, o in done], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("in_order", pa.bool_())])
    return turns.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, in_order boolean")

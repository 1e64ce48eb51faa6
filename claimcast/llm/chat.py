"""Chat conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns. It reads the rows in parallel: conversations are dealt out by
ranges of (conversation, turn), so one endless conversation spreads over many tasks. A task does not know in which state
its first conversation arrives, so it follows all states at once; a table of one row per task then tells which was the case.

Texts are escaped where they hold a control string, so no user can forge a turn, and reading the output back gives
every role and text as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.session import materialize, new_workspace


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before`` role ``between`` (one character) text ``after``. ``next_roles`` lists for each state which roles
    may follow; a state is the last role, or ``start``. ``reserved`` names further control strings that no text may hold
    unescaped. Control strings must not repeat their first character, and ``escape`` must not occur in them."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "\\"

    def __post_init__(self):
        for control in self.controls:
            if control[0] in control[1:] or self.escape in control:
                raise ValueError(f"{control!r} cannot be escaped")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.before, self.after.strip(), *self.reserved)

    def escaped(self, text: str) -> str:
        """The escape character is doubled, and put behind the first character of control strings."""
        text = text.replace(self.escape, 2 * self.escape)
        for control in self.controls:
            text = text.replace(control, control[0] + self.escape + control[1:])
        return text

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's text in parts, each with whether the model learns to write it."""
        name = self.escaped(role).replace(self.between, self.escape + self.between)
        return [(self.before + name + self.between, False), (self.escaped(text), role in self.learnt), (self.after, False)]

    def read_turn(self, text: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        body = text.removeprefix(self.before).removesuffix(self.after)
        end = re.match(f"(?:{re.escape(self.escape)}.|[^{re.escape(self.escape + self.between)}])*", body, re.DOTALL).end()
        return self.unescaped(body[:end]), self.unescaped(body[end + len(self.between) :])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Every turn as formatted text: conv_id, part and nth (their order within and across conversations), in_order (whether
    the role may stand there), and segments, an array of (text, loss).

    Turns are ordered by number, then role and text; null numbers come first. Null roles and texts count as empty, and an
    unknown or misplaced role is formatted like any other but not in order; the machine goes on from there. Repeated rows are
    turns of their own, rows without a conversation id make up one, and an empty table gives an empty result. Texts may have
    any length, and other columns are ignored.
    """
    states = ["start", *(s for s in template.next_roles if s != "start")]
    place = {s: i for i, s in enumerate(states)}
    allowed = {(place[s], r) for s, roles in template.next_roles.items() for r in roles}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, last, first = TaskContext.get().partitionId(), 0, None, True
        now = list(range(len(states)))
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if nth and conversation != last:
                    now, first = [0] * len(states), False
                fits = [(state, role) in allowed for state in now]
                now = [place.get(role, 0)] * len(states)
                segments = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                rows.append((conversation, part, nth, role, first, fits, segments))
                last, nth = conversation, nth + 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=kinds)

    names = ["conv_id", "part", "nth", "role", "carried", "fits", "segments"]
    flags, segments = "array<boolean>", "array<struct<text:string,loss:boolean>>"
    schema = f"conv_id long, part long, nth long, role string, carried boolean, fits {flags}, segments {segments}"
    parts = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
    kinds = pa.schema(zip(names, [*[pa.int64()] * 3, pa.string(), pa.bool_(), pa.list_(pa.bool_()), parts]))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    numbers = [F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).cast("long").alias("turn")]
    rows = turns.select(*numbers, text(role_column).alias("role"), text(text_column).alias("text"))
    dealt = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    read = materialize(dealt.mapInArrow(run, schema), f"{new_workspace(turns.sparkSession, 'chat')}/turns")
    ends = read.groupBy("part").agg(F.min("conv_id").alias("begins"), F.max_by(F.struct("conv_id", "role"), "nth").alias("end"))
    before = F.lag("end").over(Window.orderBy("part"))
    known = F.create_map(*(F.lit(x) for s in states for x in (s, place[s])))
    arrives = F.when(before["conv_id"].eqNullSafe(F.col("begins")), F.coalesce(known[before["role"]], F.lit(0))).otherwise(0)
    starts = ends.select("part", arrives.alias("state"))
    in_order = F.when(F.col("carried"), F.col("fits")[F.col("state")]).otherwise(F.col("fits")[0])
    return read.join(F.broadcast(starts), "part").select("conv_id", "part", "nth", in_order.alias("in_order"), "segments")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each conversation says, read back from the formatted text, to compare an output with its source.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn), loss_chars and loss_sha256 (of
    the text that the model learns to write), formatted_chars, in_order (whether all turns are). A digest needs the
    turns one after the other, so one task streams through each conversation and holds a turn at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kinds = pa.schema(
        zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        result = lambda x: {**x, "turns_sha256": x["turns_sha256"].hexdigest(), "loss_sha256": x["loss_sha256"].hexdigest()}
        for batch in batches:
            done = []
            for conversation, in_order, segments in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4))):
                if now is None or now["conv_id"] != conversation:
                    done += [now] if now else []
                    now = dict(zip(names, [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]))
                whole = "".join(s["text"] for s in segments)
                learnt = template.unescaped("".join(s["text"] for s in segments if s["loss"]))
                role, text = template.read_turn(whole)
                now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                now["loss_sha256"].update(learnt.encode())
                now["n_turns"] += 1
                now["loss_chars"] += len(learnt)
                now["formatted_chars"] += len(whole)
                now["in_order"] &= in_order
            if done:
                yield pa.RecordBatch.from_pylist([result(x) for x in done], schema=kinds)
        if now:
            yield pa.RecordBatch.from_pylist([result(now)], schema=kinds)

    ordered = formatted.select("conv_id", "part", "nth", "in_order", "segments")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth")
    return ordered.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )

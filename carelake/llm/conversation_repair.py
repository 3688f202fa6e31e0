"""Repair of broken conversations with the cheapest edits, found while their turns stream by in order.

All turns of a conversation go to one task, sorted. A first pass over the stream carries, for each role that
the repaired text may have ended with, the lowest cost so far. Which edits led there is kept with every turn
as one small number. A second pass reads the turns from the last to the first and follows these numbers.
Between the passes Spark sorts the partition, on disk where it must: a conversation may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.packing import bounded

WHITE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Initials that the repaired conversation may have ended with: nothing, system, user, assistant.
_ENDS = ("", "s", "u", "a")
#: What may follow each of them: one system turn at most, then user and assistant in turn.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
#: The edits that can go with a turn, inserted turns first.
_EDITS = ("D", "K", "R", "IK", "IR", "IIK", "IIR")
_Best = tuple[tuple[int, int] | None, ...]
_START: _Best = ((0, 0), None, None, None)


def _inserted(end: str, count: int) -> str:
    """The initials of ``count`` turns inserted after ``end``."""
    out = ""
    for _ in range(count):
        out += _NEXT[(end + out)[-1:]][-1]
    return out


def _moves(end: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """How a turn can follow ``end``: the new end, the edits and their cost."""
    # A turn inserted before a deleted one may as well follow it.
    yield end, "D", DELETE
    if fault in (BLANK, DUPLICATE):
        return
    for count in range(3):
        at = (end + _inserted(end, count))[-1:]
        cost = count * INSERT + CUT_OFF * (fault == TRUNCATED)
        if initial and initial in _NEXT[at]:
            yield initial, "I" * count + "K", cost
        yield _NEXT[at][-1], "I" * count + "R", cost + RELABEL


@lru_cache(1 << 16)
def _advance(best: _Best, initial: str, fault: str | None) -> tuple[_Best, int, int]:
    """The lowest costs one turn further, by how much all of them rose, and what led to each.

    ``best`` has, for every end, the cost above the lowest one and the place of its edits among all ends'
    edits in alphabetical order. Edits of equal cost are chosen by that order. As those of two ends always
    differ before either stops, the order of longer ones follows from it.
    """
    found: dict[str, tuple[int, int, str, int]] = {}
    for k, state in enumerate(best):
        for end, edits, cost in _moves(_ENDS[k], initial, fault) if state else ():
            way = (state[0] + cost, state[1], edits, k)
            found[end] = min(found.get(end, way), way)
    least = min(x[0] for x in found.values())
    order = sorted(x[1:3] for x in found.values())
    after = tuple((found[e][0] - least, order.index(found[e][1:3])) if e in found else None for e in _ENDS)
    back = sum((found[e][3] * 8 + _EDITS.index(found[e][2])) << 5 * k for k, e in enumerate(_ENDS) if e in found)
    return after, least, back


@lru_cache(1 << 16)
def _finish(best: _Best) -> tuple[int, int]:
    """The end with the cheapest edits if no turn follows, and their cost above the lowest one."""
    missing = (0, 2, 1, 0)
    cost, _, end = min((x[0] + INSERT * missing[k], x[1], k) for k, x in enumerate(best) if x)
    return cost, end


def _forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, place, best, total = object(), 0, _START, 0
    for batch in bounded(batches, "text"):
        out = np.zeros((batch.num_rows, 4), np.int64)
        for i, (conv, initial, fault) in enumerate(zip(*(batch[c].to_pylist() for c in ("conv_id", "initial", "fault")), strict=True)):
            if conv != now:
                now, place, best, total = conv, 0, _START, 0
            best, rise, back = _advance(best, initial, fault)
            total += rise
            more, end = _finish(best)
            out[i] = place, back, end, total + more
            place += 1
        names = ("place", "back", "end", "cost")
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out.T)], [*batch.schema.names, *names])


def _backward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, at = object(), 0
    for batch in bounded(batches, "text"):
        edits, written = [], []
        for conv, back, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "back", "end")), strict=True):
            closing = 0
            if conv != now:
                now, at, closing = conv, end, (0, 2, 1, 0)[end]
            before, edit = divmod(back >> 5 * at & 31, 8)
            inserts = _EDITS[edit].count("I")
            own = "" if edit == 0 else _ENDS[at]
            edits.append(_EDITS[edit] + "I" * closing)
            written.append(_inserted(_ENDS[before], inserts) + own + _inserted(_ENDS[at], closing))
            at = before
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string()), pa.array(written, pa.string())], [*batch.schema.names, "edits", "written"])


def _fault(text: Column, repeated: Column) -> Column:
    solid = F.rtrim(text, F.lit(WHITE))
    return F.when(solid == "", BLANK).when(repeated, DUPLICATE).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn (conv_id, turn, role, text) with its fault and the edits that repair its conversation.

    A repaired conversation is empty, or an optional system turn and then user and assistant in turn, the
    assistant last; only a role's first letter counts. Keeping a turn costs nothing, another role 1, deleting
    2, inserting an empty user or assistant turn 5, and a truncated turn that stays 5 more. Of the
    cheapest edits, those whose letters come first in the alphabet are chosen.

    Returns conv_id, place (from 0, by turn, null first; equal ones by role and text), turn, role, text, and

    * fault: ``blank``; else ``duplicate`` (an earlier turn has the same role and text); else ``truncated`` (it doesn't end in
      ``.``, ``!`` or ``?``); else null. Blank and duplicate turns are always deleted.
    * edits: I for each turn inserted before this one, then K (keep), R (other role) or D (delete); after the
      last turn, I for each turn inserted at the end.
    * written: the first letters of the roles that these edits leave, in order.
    * cost: of the conversation, if it ended here.

    A null role or text is a single space. Turns with a null conv_id are one conversation. Other columns are not read.
    """
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # The window's rows already lie together, so that only this line shuffles.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    rows = rows.withColumn("fault", _fault(F.col("text"), F.col("again"))).withColumn("initial", F.left("role", F.lit(1)))
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "again").drop("again")
    schema = "conv_id long, turn long, role string, text string, fault string, initial string, place long, back long, end long, cost long"
    found = ordered.mapInArrow(_forward, schema).sortWithinPartitions("conv_id", F.desc("place"))
    found = found.mapInArrow(_backward, f"{schema}, edits string, written string")
    return found.select("conv_id", "place", "turn", "role", "text", "fault", "edits", "written", "cost")


def repaired(role: str, text: str, edits: str, written: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a turn of ``repair_turns`` leaves."""
    kind = edits.strip("I")
    own = len(edits) - len(edits.lstrip("I")) if kind != "D" else -1
    return [((role if kind == "K" else _NAMES[x]), text) if i == own else (_NAMES[x], "") for i, x in enumerate(written)]


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What is reported on one conversation, while its turns come in order."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, 0
        self.first = self.last = None
        self.numbers, self.initial, self.audit, self.sha, self.begun = 0, None, [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, written: str, cost: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial, self.cost = role[:1], cost
        self.audit.append(edits)
        for name, content in repaired(role, text, edits, written):
            self.sha.update(f"{chr(10) * self.begun}{name}:{content}".encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.sha.hexdigest()}


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(x.split()[0], pa.string() if "string" in x else pa.int64()) for x in _REPORT.split(", ")])
    now: _Summary | None = None
    for batch in bounded(batches, "text"):
        done = []
        for conv, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits", "written", "cost")), strict=True):
            if now is None or now.conv != conv:
                done += [now.row()] if now else []
                now = _Summary(conv)
            now.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: what was wrong with its turns and how they are repaired.

    gaps (turn numbers missing between the first and the last), blank, duplicate and truncated (turns by
    fault), illegal (neighbours whose roles can't follow each other), cost, audit (all edits) and
    repaired_sha256 (digest of the repaired ``role:text``, one after another on lines of their own). A conversation without
    turns has zeros and an empty text's digest.
    """
    found = repair_turns(turns).sortWithinPartitions("conv_id", "place").mapInArrow(_summaries, _REPORT)
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    out = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    return out.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))

"""Repair the turns of damaged conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Turns can be kept (K), given the other role (R) or deleted (D), and empty turns
can be inserted (I). Blank and repeated turns must go. Turns whose text breaks off cost extra if
they stay. Of equally cheap repairs, the one whose edits spell the smallest string is taken.

The search follows Hirschberg. While reading a conversation, all that matters of the repair so far
is which role came last, so four states are enough. A forward pass over the first half gives the
least cost of reaching each state in the middle, a backward pass over the second half the cost of
going on from there. The best crossing splits the conversation into two independent halves, which
are treated alike. So no table of all turns and states is kept.

A conversation may be of any length. Turns are sorted over all tasks and cut into blocks. Each
block is first reduced to its costs from every state to every state; the crossings between blocks
are chosen from these, and then each block is repaired on its own.

Conversations are told apart by ``conv_id``, null being one of them. Turns are ordered by ``turn``
(nulls first), role and text. Null roles and texts count as empty.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from scholarflow.llm.storage import stored

WHITE = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN_OFF = 5
# Binary digits of a row's place inside its block.
BLOCK_BITS = 17

# States: nothing yet (0), or after a system (1), a user's (2) or an assistant's turn (3); and the
# state after one more turn of a user or assistant.
STATES = range(4)
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
# Inserted turns that complete a conversation which ends in each state.
CLOSING = ("", "II", "I", "")

# Per state: least cost of reaching it, and the rank of its edits among those of all states.
Reached = tuple[tuple[float, int], ...]
# What a turn or a block does: ``Reached`` from each state.
Step = tuple[Reached, ...]


def ranked(found: list[tuple]) -> Reached:
    """(cost, rank) of (cost, edits) for each state; the edits only need an order."""
    order = sorted(edits for _, edits in found)
    return tuple((cost, order.index(edits)) for cost, edits in found)


@cache
def edits_of_turn(code: str) -> tuple[tuple[tuple[float, str], ...], ...]:
    """From each state to each: cost and letters of the best edits for a turn.

    ``code`` is the first letter of its role, in upper case if the text breaks off, or ``-`` if the
    turn must go.
    """
    table = []
    for start in STATES:
        best = [(math.inf, "")] * len(STATES)
        state = start
        for inserted in range(3):
            ends = [("D", state)]
            if code != "-":
                ends.append(("K" if ROLES[NEXT[state]][0] == code.lower() else "R", NEXT[state]))
            if code in "sS" and state == 0:
                ends.append(("K", 1))
            for edit, end in ends:
                cost = inserted * COSTS["I"] + COSTS[edit] + (BROKEN_OFF if code.isupper() and edit != "D" else 0)
                best[end] = min(best[end], (cost, "I" * inserted + edit))
            state = NEXT[state]
        table.append(tuple(best))
    return tuple(table)


@cache
def step_of(code: str) -> Step:
    return tuple(ranked(list(row)) for row in edits_of_turn(code))


# Closing a conversation leads back to the first state.
CLOSE: Step = tuple(((len(edits) * COSTS["I"], 0),) + ((math.inf, 0),) * 3 for edits in CLOSING)


def from_state(state: int) -> Reached:
    return tuple((0 if s == state else math.inf, 0) for s in STATES)


@lru_cache(100_000)
def forward_step(reached: Reached, step: Step) -> tuple[float, Reached]:
    """States after one more step, as a common cost and what each state costs beyond it."""
    best = []
    for end in STATES:
        cost, before, last = min((cost + step[s][end][0], rank, step[s][end][1]) for s, (cost, rank) in enumerate(reached))
        best.append((cost, (before, last)))
    least = min(cost for cost, _ in best)
    return least, ranked([(cost - least, edits) for cost, edits in best])


@lru_cache(100_000)
def backward_step(step: Step, ahead: tuple[float, ...]) -> tuple[float, ...]:
    costs = [min(cost + ahead[end] for end, (cost, _) in enumerate(row)) for row in step]
    least = min(costs)
    return tuple(cost - least for cost in costs)


def forward(steps: Sequence[Step], state: int) -> tuple[float, Reached]:
    total, reached = 0, from_state(state)
    for step in steps:
        cost, reached = forward_step(reached, step)
        total += cost
    return total, reached


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states between the steps on the best way from ``start`` to ``end``."""
    if len(steps) < 2:
        return []
    half = len(steps) // 2
    _, reached = forward(steps[:half], start)
    ahead = tuple(0 if s == end else math.inf for s in STATES)
    for step in reversed(steps[half:]):
        ahead = backward_step(step, ahead)
    middle = min(STATES, key=lambda s: (reached[s][0] + ahead[s], reached[s][1]))
    return [*crossings(steps[:half], start, middle), middle, *crossings(steps[half:], middle, end)]


def block_costs(codes: pd.Series) -> pd.Series:
    """The step that a whole block makes, as JSON."""

    def whole(codes: str) -> str:
        ways = [forward([step_of(c) for c in codes], s) for s in STATES]
        return json.dumps([[(total + cost, rank) for cost, rank in reached] for total, reached in ways])

    return codes.map(whole)


def block_ends(blocks: pd.Series) -> pd.Series:
    """The state after each block of a conversation, given the blocks' steps."""

    def ends(steps: Sequence[str]) -> list[int]:
        read = [tuple(tuple(map(tuple, row)) for row in json.loads(s)) for s in steps]
        return crossings([*read, CLOSE], 0, 0)

    return blocks.map(ends)


def block_changes(codes: pd.Series, start: pd.Series, end: pd.Series, closing: pd.Series) -> pd.Series:
    """All edits of a block but K: place of the turn, place of the edit at this turn, edit, new role.

    The turn itself has slot 2, turns inserted before it have lower and after it higher slots.
    """

    def changes(codes: str, start: int, end: int, closing: bool) -> list[tuple]:
        states = [start, *crossings([step_of(c) for c in codes], start, end), end]
        found = []
        for k, code in enumerate(codes):
            state, edits = states[k], edits_of_turn(code)[states[k]][states[k + 1]][1]
            for slot in range(len(edits) - 1):
                state = NEXT[state]
                found.append((k, slot, "I", ROLES[state]))
            if edits[-1] != "K":
                found.append((k, 2, edits[-1], ROLES[states[k + 1]] if edits[-1] == "R" else None))
        state = end
        for slot in range(len(CLOSING[end]) if closing else 0):
            state = NEXT[state]
            found.append((len(codes) - 1, 3 + slot, "I", ROLES[state]))
        return found

    return pd.Series([changes(*row) for row in zip(codes, start, end, closing, strict=True)])


def checked_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their place ``at`` in the order of all rows and their fault.

    A turn is ``blank``, or a ``duplicate`` of an earlier one, or ``truncated``, or has no fault.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    state = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("at"), state.alias("state"), same.alias("same")), "turns"
    )
    repeated = placed.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("state") == "blank", "blank").when(F.col("at") > F.col("first"), "duplicate").otherwise(F.col("state"))
    return placed.join(repeated, "same", "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault"))


def repaired_turns(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """All turns and the inserted ones, each with its edit.

    Columns: conv_id; ``at`` and ``slot``, which order a conversation; turn, role, text and fault
    as they were (null for inserted turns, but for an empty text); edit (K, R, D or I); and
    ``new_role``, null for deleted turns. Without the rows of edit D it is the repaired conversation.
    """
    costs_of, ends_of = pandas_udf(block_costs, "string"), pandas_udf(block_ends, "array<int>")
    changes_of = pandas_udf(block_changes, "array<struct<turn:int,slot:int,edit:string,role:string>>")
    rows = stored(checked_turns(turns), "checked")
    letter = F.substring("role", 1, 1)
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))), lambda x: x["code"]), "")
    blocks = stored(
        rows.groupBy("conv_id", F.shiftright("at", block_bits)).agg(F.min("at").alias("first"), codes.alias("codes"))
        .select("conv_id", "first", "codes", costs_of("codes").alias("costs")), "blocks"
    )
    listed = F.array_sort(F.collect_list(F.struct("first", "costs")))
    chats = blocks.groupBy("conv_id").agg(listed.alias("blocks")).select("blocks", ends_of(F.col("blocks.costs")).alias("ends"))
    ways = chats.select(F.posexplode("blocks.first").alias("k", "first"), "ends").select(
        "first", F.when(F.col("k") == 0, 0).otherwise(F.get("ends", F.col("k") - 1)).alias("start"),
        F.get("ends", F.col("k")).alias("end"), (F.col("k") == F.size("ends") - 1).alias("closing"),
    )
    changes = stored(
        blocks.join(ways, "first").select("conv_id", "first", F.explode(changes_of("codes", "start", "end", "closing")).alias("x"))
        .select("conv_id", (F.col("first") + F.col("x.turn")).alias("at"), "x.slot", "x.edit", F.col("x.role").alias("new_role")), "changes"
    )
    edits = changes.where("slot = 2").select("at", "edit", "new_role")
    edit = F.coalesce("edit", F.lit("K"))
    old = rows.join(edits, "at", "left").select(
        "conv_id", "at", F.lit(2).alias("slot"), "turn", "role", "text", "fault", edit.alias("edit"),
        F.when(edit == "K", F.col("role")).otherwise(F.col("new_role")).alias("new_role"),
    )
    new = changes.where("slot <> 2").select("conv_id", "at", "slot", F.lit("").alias("text"), "edit", "new_role")
    return old.unionByName(new, allowMissingColumns=True)


class Summary:
    """What was wrong with one conversation and what it became, gathered turn by turn."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = self.kept = 0
        self.audit, self.text = [], hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            if fault is not None:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if edit != "D":
            self.text.update(f"{'\n' if self.kept else ''}{new_role}:{text}".encode())
            self.kept += 1
        self.cost += COSTS[edit] + (BROKEN_OFF if fault == "truncated" and edit != "D" else 0)
        self.audit.append(edit)

    def row(self, chat) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return chat, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_summaries(turns: DataFrame, chats: DataFrame | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per conversation: missing turn numbers, faults, turns in an illegal order, cost and letters of
    the edits, and a digest of the repaired ``role:text`` lines.

    ``chats`` (conv_id) names conversations that are to be listed even if they have no turns. A
    conversation's digest needs its turns one after the other; they are read in order and not held.
    """
    columns = ["turn", "role", "text", "fault", "edit", "new_role"]
    rows = repaired_turns(turns, block_bits).select("conv_id", "at", "slot", *columns)
    if chats is not None:
        rows = rows.unionByName(chats.select("conv_id").distinct(), allowMissingColumns=True)
    kind = turns.select("conv_id").limit(0).toArrow().schema.field(0).type
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda done: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=["conv_id", *names])
        chat, summary = None, None
        for batch in batches:
            done = []
            for now, at, _, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or now != chat:
                    if summary is not None:
                        done.append(summary.row(chat))
                    chat, summary = now, Summary()
                if at is not None:
                    summary.add(*turn)
            if done:
                yield table(done)
        if summary is not None:
            yield table([summary.row(chat)])

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[:6]) + ", audit string, repaired_sha256 string"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", "slot").mapInArrow(summarize, schema)

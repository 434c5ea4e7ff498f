"""Conversation repair against trying every edit, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from scholarflow.llm.chat_repair import repair_summaries, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string"


def every_repair(rows: list[tuple[str, str]]):
    """(cost, audit, lines) of all ways to edit the turns, with up to two insertions at each place."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not text else "duplicate" if row in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(row)
    inserts = [()] + [(r,) for r in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    ways = [(0, "", ())]
    for (role, text), fault in zip([*rows, (None, None)], [*faults, None], strict=True):
        grown = []
        for (cost, audit, lines), added in itertools.product(ways, inserts):
            cost, audit, lines = cost + 5 * len(added), audit + "I" * len(added), lines + tuple((r, "") for r in added)
            if role is None:
                grown.append((cost, audit, lines))
                continue
            grown.append((cost + 2, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                grown.append((cost + more, audit + "K", (*lines, (role, text))))
                grown += [(cost + more + 1, audit + "R", (*lines, (r, text))) for r in ("user", "assistant") if r != role]
        ways = [w for w in grown if re.fullmatch("(s?(ua)*u?)?", "".join((r or "?")[0] for r, _ in w[2]))]
    return min(w for w in ways if re.fullmatch("(s?(ua)+)?", "".join((r or "?")[0] for r, _ in w[2]))), faults


def expected(rows: list[tuple[int | None, str, str]]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    (cost, audit, lines), faults = every_repair([r[1:] for r in rows])
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


# The smaller the blocks, the more crossings between them have to be found.
@pytest.mark.parametrize("block_bits", [1, 17])
def test_repairs_equal_the_best_of_all_edits(spark, block_bits):
    rng, chats = random.Random(5), {}
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    for chat in range(300):
        rows = []
        for turn in range(rng.randrange(5)):
            text = rng.choice(["Yes.", "No!", "Why?\n", "half a", " \t", "", f"{chat} {turn}.", f"{turn}?"])
            rows.append((rng.choice([turn, turn * 2, None]), rng.choice(roles), text))
        if rows:
            chats[chat] = rows
    turns = spark.createDataFrame([(c, *r) for c, rows in chats.items() for r in rows], COLUMNS).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_summaries(turns, block_bits=block_bits).collect()}
    assert got == {c: expected(rows) for c, rows in chats.items()}


def test_one_long_conversation_in_blocks(spark):
    rng = random.Random(6)
    rows = [(1, k, rng.choice(["user", "assistant"]), f"{k}{rng.choice('..!,')}") for k in range(5000)]
    turns = spark.createDataFrame(rows, COLUMNS)
    parts, whole = (repair_summaries(turns, block_bits=b).collect() for b in (5, 17))
    assert parts == whole and parts[0].cost > 0


def test_repaired_turns_form_a_conversation(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Good."), (None, 3, "user", "cut off"), (None, None, None, None), (2, 0, "system", "Be brief.")]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], COLUMNS + ", at long, edit string")
    got = [(r.conv_id, r.role, r.fault, r.edit, r.new_role) for r in repaired_turns(turns).orderBy("conv_id", "at", "slot").collect()]
    assert got == [
        (None, "", "blank", "D", None), (None, "user", "truncated", "D", None),
        (1, "assistant", None, "R", "user"), (1, "assistant", None, "K", "assistant"),
        (2, "system", None, "D", None),
    ]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    listed = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert sorted((tuple(r) for r in repair_summaries(none, listed).collect()), key=str) == [(7, *empty), (None, *empty)]
    assert repair_summaries(none).collect() == []

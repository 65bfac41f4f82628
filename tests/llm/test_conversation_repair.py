"""Conversation repair against a search over all edits.  All conversations here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tillflow.llm.conversation_repair import COSTS, TRUNCATED_COST, repair_audit, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and result of the best repair, by Dijkstra's search over whole edit texts."""
    found, heap = faults(turns), [(0, "", 0, ())]
    while heap:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, "\n".join(f"{role}:{text}" for role, text in out)
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if len(out) < len(turns) * 2 + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + COSTS["Insert"], edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + COSTS["Delete"], edits + "D", at + 1, out))
            if found[at] in (None, "truncated"):
                more = TRUNCATED_COST * (found[at] == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + COSTS["Rerole"], edits + "R", at + 1, (*out, (other, text))))
    raise AssertionError("no repair")


def made_up(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "", "tool", "umpire"], ["A.", "B!", "C", " \n", "Yes?\t", "É", "D", "E.", "F."]
    turns = [(pick.choice([None, 0, 1, 2, 5, 9]), pick.choice(roles[: pick.choice([2, 3, 6])]), pick.choice(texts)) for _ in range(pick.randrange(1, 6))]
    return sorted(turns, key=lambda turn: (turn[0] is not None, turn))


def test_equals_a_search_over_all_edits(spark):
    made = {number: made_up(number) for number in range(250)}
    rows = [(number, *turn) for number, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {row.conv_id: row for row in repair_audit(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got.keys() == made.keys()
    for number, turns in made.items():
        cost, audit, text = cheapest(turns)
        row, found = got[number], faults(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for _, role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_carries_its_state_over_batches(spark, batch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch)
    try:
        turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(2001)]
        rows = repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    finally:
        spark.conf.set(key, before)
    assert [row.edit for row in rows] == ["Keep"] * 2001 + ["Insert"]
    assert [row.turn for row in rows] == [*range(2001), None]


def test_odd_rows(spark):
    long = "word " * 300_000 + "end."
    rows = [
        (None, None, None, None), (None, 1, "user", long), (None, 1, "user", long), (None, 2, "assistant", "Ok."),
        (2**62 + 1, 2**61 + 1, "user", "Hi."), (5, 1, "", "No role."),
    ]
    turns = spark.createDataFrame([(*row, "mine", "mine") for row in rows], f"{SCHEMA}, fault string, edit string")
    repaired = repair_conversations(turns)
    assert repaired.columns == ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    got = {row.conv_id: (row.blank, row.duplicate, row.audit) for row in repair_audit(repaired).collect()}
    assert got == {None: (1, 1, "DKDK"), 2**62 + 1: (0, 0, "KI"), 5: (0, 0, "D")}
    assert 2**61 + 1 in {row.turn for row in repaired.collect()}
    assert repair_audit(repair_conversations(turns.limit(0))).count() == 0

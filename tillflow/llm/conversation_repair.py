"""Repairing the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant in turn, the
assistant last.  Turns may be kept, given another role, deleted, or inserted with an empty text.

A conversation's rows go to one partition, sorted by turn, and are read twice as a stream.  The
first reading runs from the last turn to the first.  It carries the cost of finishing from each state
over the Arrow batches, and leaves on each row four letters that say what to do there from each
state.  The second reading follows these letters from the first turn on.  Neither holds more than a batch, and
Spark's sort moves the letters to disk where a conversation is too large for memory.
"""

from __future__ import annotations

import functools
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACES = " \t\n\x0b\x0c\r"

#: The initial of the last role so far is the state; these initials may follow it.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = "".join(FOLLOWERS)
ROLES = {"u": "user", "a": "assistant"}
#: Roles still missing when a conversation ends in a state.
MISSING = {"": "", "s": "ua", "u": "a", "a": ""}
#: What to do with a turn, as one letter: the edits in order, by their initials.
CHOICES = {"D": "D", "K": "K", "R": "R", "k": "IK", "r": "IR"}
AT_END = tuple(COSTS[INSERT] * len(missing) for missing in MISSING.values())


def next_role(state: str) -> str:
    """Initial of the role that an inserted or changed turn takes after a state."""
    return FOLLOWERS[state][-1]


@functools.lru_cache(maxsize=100_000)
def decide(to_go: tuple[int, ...], initial: str, must_go: bool, extra: int) -> tuple[tuple[int, ...], str]:
    """The cheapest choice for one turn from each state, and the costs from there to the end.

    ``to_go`` holds the costs after the turn, less their minimum, so that few different values occur.
    Equal costs are settled by the edits' initials.  No choice is a prefix of another, so this
    also gives the least text of all edits.
    """
    after, costs, letters = dict(zip(["", *STATES], to_go)), [], []
    for state in ["", *STATES]:
        options = [(COSTS[DELETE] + after[state], "D", "D")]
        for before, at, keep, rerole in ((0, state, "K", "R"), (COSTS[INSERT], next_role(state), "k", "r")):
            if must_go:
                break
            if initial and initial in FOLLOWERS[at]:
                options.append((before + extra + after[initial], CHOICES[keep], keep))
            options.append((before + extra + COSTS[REROLE] + after[next_role(at)], CHOICES[rerole], rerole))
        cost, _, letter = min(options)
        costs.append(cost)
        letters.append(letter)
    least = min(costs)
    return tuple(cost - least for cost in costs), "".join(letters)


def _decided(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the column ``choices`` to rows that come by conversation, last turn first."""
    current, to_go = object(), AT_END
    for frame in frames:
        choices = []
        for conversation, role, fault in zip(frame["conv_id"], frame["role"], frame["fault"]):
            if conversation != current:
                current, to_go = conversation, AT_END
            to_go, letters = decide(to_go, role[:1], fault in (BLANK, DUPLICATE), TRUNCATED_COST * (fault == TRUNCATED))
            choices.append(letters)
        yield frame.assign(choices=choices)


OUT = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]


def _followed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edited rows, from rows that come by conversation, first turn first."""
    index = {state: i for i, state in enumerate(["", *STATES])}
    current, state = object(), ""

    def inserted(roles: str) -> list[tuple]:
        return [(current, None, None, "", None, INSERT, ROLES[role]) for role in roles]

    for frame in frames:
        rows = []
        for conversation, turn, role, text, fault, choices in zip(*(frame[name] for name in [*OUT[:5], "choices"])):
            if conversation != current:
                rows += inserted(MISSING[state])
                current, state = conversation, ""
            edits = CHOICES[choices[index[state]]]
            if edits[0] == "I":
                state = next_role(state)
                rows += inserted(state)
            if edits[-1] == "D":
                edit, new_role = DELETE, None
            elif edits[-1] == "K":
                edit, new_role, state = KEEP, role, role[0]
            else:
                state = next_role(state)
                edit, new_role = REROLE, ROLES[state]
            rows.append((conversation, turn, role, text, fault, edit, new_role))
        yield pd.DataFrame(rows, columns=OUT)
    if MISSING[state]:
        yield pd.DataFrame(inserted(MISSING[state]), columns=OUT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` and every inserted one, with what became of it.

    ``fault`` is ``blank`` (no word), ``duplicate`` (role and text stood earlier in the conversation),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``) or null.  ``edit`` is Keep, Rerole, Delete or
    Insert, and ``new_role`` the role afterwards, null for deleted turns.  Inserted turns have an empty text and
    no ``turn`` or ``role``.  Blank and duplicate turns are always deleted.  Of equally cheap
    repairs the one whose edits have the least initials in order is taken.

    Turns are read by ``turn`` (null first), then role and text; repeated rows are duplicates.  A null role
    or text is empty, rows without ``conv_id`` form one conversation, and other columns are left out.
    The rows of a conversation come together and in order.
    """
    types = dict(turns.dtypes)
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(trimmed == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # The window needs no further shuffle: all rows it compares share a conversation.
    together = (
        turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(copies))
        .withColumn("fault", fault)
    )
    # Ids and turns travel as text, since pandas turns whole numbers with nulls into fractions.
    texts = "conv_id string, turn string, role string, text string, fault string"
    as_text = lambda *more: [F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", *more]
    last_first = together.sortWithinPartitions(*(F.col(name).desc() for name in order))
    numbered = last_first.select(*as_text("fault", F.monotonically_increasing_id().alias("from_end")))
    decided = numbered.mapInPandas(_decided, f"{texts}, from_end long, choices string")
    first_first = decided.sortWithinPartitions(F.col("from_end").desc()).drop("from_end")
    edited = first_first.mapInPandas(_followed, f"{texts}, edit string, new_role string")
    return edited.select(F.col("conv_id").cast(types["conv_id"]), F.col("turn").cast(types["turn"]), *OUT[2:])


class _Audit:
    """Running figures of one conversation."""

    def __init__(self, conversation: str | None) -> None:
        self.conversation, self.digest, self.audit = conversation, hashlib.sha256(), io.StringIO()
        self.faults, self.turns = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0
        self.first = self.last = self.initial = None
        self.illegal = self.cost = self.kept = 0

    def add(self, turn: str | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.write(edit[0])
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if fault:
            self.faults[fault] += 1
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text}".encode())
            self.kept += 1
        if edit == INSERT:
            return
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.getvalue(), self.digest.hexdigest())


AUDIT = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]


def _audited(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for frame in frames:
        done = []
        for conversation, *turn in frame.itertuples(index=False, name=None):
            if current is None or conversation != current.conversation:
                if current is not None:
                    done.append(current.row())
                current = _Audit(conversation)
            current.add(*turn)
        yield pd.DataFrame(done, columns=AUDIT)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=AUDIT)


def repair_audit(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned, unsorted and unfiltered.

    ``gaps`` counts whole turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbouring turns whose roles may not follow each other, all before
    the repair.  ``cost`` and ``audit`` are the edits' total cost and initials, and ``repaired_sha256`` is the
    digest of the sound conversation, one ``role:text`` per line.
    """
    kind = dict(repaired.dtypes)["conv_id"]
    rows = repaired.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), *OUT[2:])
    counts = ", ".join(f"{name} long" for name in AUDIT[1:7])
    audited = rows.mapInPandas(_audited, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return audited.withColumn("conv_id", F.col("conv_id").cast(kind))

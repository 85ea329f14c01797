"""Repair the order of roles in conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Each row is kept, given another role or deleted,
and empty turns may be inserted. Blank rows and repeats must go.

All rows of a conversation meet in one task, since each edit depends on all
others, but they only pass through it: sorted from the last turn to the first,
every row is given its best edit for each state that the turns before it may
leave, two bytes a row. Sorted the other way round, the rows are then read once
more and edited from the first turn on. Spark's sorts hold the rows in between
and spill those of giant conversations to disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
_SPACE = " \t\n\x0b\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
#: What can happen to a row: up to two insertions before it, then its own edit. In the order of preference among equals.
_MOVES = sorted(INSERT * before + own for before in range(3) for own in (KEEP, REROLE, DELETE))
#: Cheapest way to end from each state, relative to the others.
_AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def _next_speaker(state: int) -> int:
    """The only state that an inserted or renamed turn can lead to."""
    return _ASSISTANT if state == _USER else _USER


def _after(state: int, move: str, initial: str) -> int | None:
    """The state that a move leaves, or None where the row may not be kept there."""
    for edit in move:
        if edit in (INSERT, REROLE):
            state = _next_speaker(state)
        elif edit == KEEP:
            if initial == "s" and state == _START:
                state = _SYSTEM
            elif initial == "ua"[state == _USER]:
                state = _next_speaker(state)
            else:
                return None
    return state


@lru_cache(maxsize=None)
def _step(costs: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a row to the end, less their minimum, and the best moves, four bits a state."""
    best, moves = [], 0
    for state in range(4):
        options = []
        for number, move in enumerate(_MOVES):
            left = _after(state, move, initial)
            kept = move[-1] != DELETE
            if left is not None and not (kept and fault in ("blank", "duplicate")):
                options.append((sum(map(COSTS.get, move)) + (kept and fault == "truncated") * TRUNCATED_COST + costs[left], number))
        cost, number = min(options)
        best.append(cost)
        moves |= number << 4 * state
    return tuple(cost - min(best) for cost in best), moves


def _with_moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the best moves and the number of later rows; rows come from the last turn to the first."""
    current, costs, later = None, _AT_END, 0
    for batch in batches:
        moves, numbers = [], []
        for conversation, role, fault in zip(batch["conversation"], batch["role"], batch["fault"]):
            if conversation != current:
                current, costs, later = conversation, _AT_END, 0
            costs, found = _step(costs, role[:1] if role[:1] in tuple("sua") else "", fault)
            moves.append(found)
            numbers.append(later)
            later += 1
        yield batch.assign(moves=moves, later=numbers)


_EDITS = "conversation string, place long, edit string, turn string, old_role string, role string, text string, fault string"


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit, in order; rows come from the first turn to the last."""
    current, state, place = None, _START, 0

    def inserted(count: int) -> list[tuple]:
        nonlocal state, place
        rows = []
        for _ in range(count):
            state, place = _next_speaker(state), place + 1
            rows.append((current, place, INSERT, None, None, _NAMES[state], "", ""))
        return rows

    ending = (0, 2, 1, 0)
    for batch in batches:
        rows = []
        for conversation, turn, role, text, fault, moves in zip(*(batch[c] for c in ("conversation", "turn", "role", "text", "fault", "moves"))):
            if conversation != current:
                rows += inserted(ending[state])
                current, state, place = conversation, _START, 0
            move = _MOVES[moves >> 4 * state & 15]
            rows += inserted(len(move) - 1)
            state, place = _after(state, move[-1], role[:1]), place + 1
            rows.append((conversation, place, move[-1], turn, role, _NAMES[state] if move[-1] == REROLE else role, text, fault))
        yield pd.DataFrame(rows, columns=_EDITS.replace(" long", "").replace(" string", "").split(", "))
    if ending[state]:
        yield pd.DataFrame(inserted(ending[state]), columns=_EDITS.replace(" long", "").replace(" string", "").split(", "))


def edits(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit of every conversation: place, edit, turn, old and new role, text and fault ('' if none).

    The repaired conversation is what remains without the deleted rows.
    Conversation and turn come as text; inserted rows have no turn and an
    empty text. Rows without a turn come first, rows of one turn in the order
    of role and text, and a null role or text counts as one space. Of repeated
    rows the first stays. Each partition holds whole conversations in order.
    """
    blank = F.lit(" ")
    given = rows.select(F.coalesce(F.col(conversation).cast("string"), F.lit("")).alias("conversation"), F.col(turn).alias("_at"),
                        F.col(turn).cast("string").alias("turn"), F.coalesce(F.col(role), blank).alias("role"),
                        F.coalesce(F.col(text), blank).alias("text")).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("_at").asc_nulls_first())
    words = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = (F.when(words == "", "blank").when(F.col("_copy") > 1, "duplicate")
             .when(~F.substring(words, -1, 1).isin(*".!?"), "truncated").otherwise(""))
    backwards = (given.withColumn("_copy", F.row_number().over(same)).withColumn("fault", fault)
                 .sortWithinPartitions("conversation", F.col("_at").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("_copy"))
                 .select("conversation", "turn", "role", "text", "fault"))
    moves = backwards.mapInPandas(_with_moves, "conversation string, turn string, role string, text string, fault string, moves int, later long")
    return moves.sortWithinPartitions("conversation", F.desc("later")).mapInPandas(_edited, _EDITS)


_REPORT = ("conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
_NOTHING = hashlib.sha256().hexdigest()


class _Summary:
    """Counts and digests of one conversation, fed edit by edit."""

    def __init__(self, conversation: str):
        self.conversation, self.audit, self.cost, self.illegal, self.text = conversation, [], 0, 0, hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.initial = None
        self.turns, self.begun = 0, False

    def add(self, edit: str, turn: str | None, old_role: str | None, role: str, text: str, fault: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (fault == "truncated" and edit != DELETE) * TRUNCATED_COST
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1
        if edit != INSERT:
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if edit != DELETE:
            self.text.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, summary = [c.split()[0] for c in _REPORT.split(", ")], None
    for batch in batches:
        done = []
        for conversation, *edit in zip(*(batch[c] for c in ("conversation", "edit", "turn", "old_role", "role", "text", "fault"))):
            if summary is None or conversation != summary.conversation:
                done += [summary.row()] if summary else []
                summary = _Summary(conversation)
            summary.add(*edit)
        yield pd.DataFrame(done, columns=names)
    if summary:
        yield pd.DataFrame([summary.row()], columns=names)


def repair_report(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults, edits with their cost, and a digest of the repaired text for every ``conv_id`` of ``expected``.

    ``gaps`` counts whole numbers missing between the first and last turn,
    ``illegal`` the neighbours whose roles may not follow each other. A
    conversation without rows has zeros and an empty audit.
    """
    found = edits(rows).mapInPandas(_summaries, _REPORT)
    ids = expected.select("conv_id").distinct().withColumn("conversation", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.join(found, "conversation", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(_NOTHING)).alias("repaired_sha256"))

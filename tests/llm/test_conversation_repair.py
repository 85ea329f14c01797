"""Cheapest edits against a search over all short edit sequences. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import count

from listingflow.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(rows):
    """(cost, audit, repaired rows) by trying edit sequences from the cheapest up, ties in ASCII order."""
    seen, order = set(), count()
    agenda = [(0, "", 0, ())]
    while True:
        cost, audit, at, kept = heapq.heappop(agenda)
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, kept
        if not SOUND.fullmatch(initials) and not SOUND.fullmatch(initials + "a") and not SOUND.fullmatch(initials + "ua"):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(agenda, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(agenda, (cost + 3, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(agenda, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(agenda, (cost + 2 + more, audit + "R", at + 1, (*kept, (other, text))))


def _expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faulty, said = [], set()
    for turn, role, text in rows:
        words = text.strip(" \t\n\r\x0b\f")
        fault = "blank" if not words else "duplicate" if (role, text) in said else "truncated" if words[-1] not in ".!?" else ""
        said.add((role, text))
        faulty.append((role, text, fault))
    cost, audit, kept = _cheapest(faulty)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for r, _, _ in faulty]
    faults = [f for _, _, f in faulty]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_cheapest_repairs(spark):
    rng, rows, talks = random.Random(4), [], {}
    for talk in range(300):
        turns = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  rng.choice(["Yes.", "No!", "Why?", "cut", "", " \n", None, "So. ", "é"])) for _ in range(rng.randint(1, 6))]
        talks[talk] = turns
        rows += [(talk, *turn, "x") for turn in turns]
    talks[300] = []
    found = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(t,) for t in [*talks, 300]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(found, ids).collect()}
    assert got.keys() == talks.keys()
    for talk, turns in talks.items():
        assert got[talk] == _expected(turns), turns


def test_long_conversation_crosses_batches(spark):
    size = 30_000
    rows = spark.range(size).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    gone = rows.where(f"turn <> {size // 2}")
    row = repair.repair_report(gone, rows).collect()[0]
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert len(row.audit) == size and row.audit.count("I") == 1


def test_edits_keep_the_texts(spark):
    rows = spark.createDataFrame([("b", 2, "assistant", "Fine."), ("b", 1, "tool", "How are you?")], "conv_id string, turn int, role string, text string")
    found = [(r.place, r.edit, r.turn, r.role, r.text) for r in repair.edits(rows).collect()]
    assert found == [(1, "R", "1", "user", "How are you?"), (2, "K", "2", "assistant", "Fine.")]
    assert repair.edits(rows.where("false")).count() == 0

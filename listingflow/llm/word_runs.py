"""Find stretches of a text that repeat one sequence of words over and over, and keep one copy of it.

A run is a stretch of words with smallest period q that no neighbouring word
continues. The suffixes of a text are sorted, and neighbours are united from
the longest common prefix down, each class as an ordered set of positions.
Where two positions become neighbours in a set and lie no further apart than
their common prefix is long, the words between them repeat: their distance is
the smallest period of a run that ends where the common prefix does.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.llm.batches import with_columns

#: A run has at least so many words, and its sequence occurs so many times in full.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: The first two occurrences in a run of that size have so many words in common.
_COMMON = LEAST_WORDS - 1
RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and how many items each has in common with the next."""
    size, step, ranks = len(numbers), 1, []
    rank = np.unique(numbers, return_inverse=True)[1].astype(np.int64)
    while True:
        ranks.append(np.append(rank, -1))
        follower = np.zeros(size, np.int64)
        follower[:max(size - step, 0)] = rank[step:] + 1
        keys = rank * (size + 1) + follower
        order = np.argsort(keys, kind="stable")
        changes = np.diff(keys[order]) != 0
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        step *= 2
        if changes.all():
            break
    one, other, common = order[:-1], order[1:], np.zeros(size - 1, np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        common += (ranks[power][one + common] == ranks[power][other + common]).astype(np.int64) << power
    return order, common


def repetitions(order: np.ndarray, common: np.ndarray) -> dict[tuple[int, int], int]:
    """Start of each repetition by its (end, period), from classes of suffixes united by falling common length."""
    starts, edges = order.tolist(), np.flatnonzero(common >= _COMMON)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    parent, members, found = {}, {}, {}

    def root(at: int) -> int:
        while (up := parent.setdefault(at, at)) != at:
            parent[at] = at = parent[up]
        return at

    def seed(one: int, other: int, length: int) -> None:
        if other - one <= length:
            run = (other + length, other - one)
            found[run] = min(found.get(run, one), one)

    for edge, length in zip(edges.tolist(), common[edges].tolist()):
        large, small = root(edge), root(edge + 1)
        into, moved = members.pop(large, None) or [starts[large]], members.pop(small, None) or [starts[small]]
        if len(into) < len(moved):
            large, small, into, moved = small, large, moved, into
        for preceding, position, following in zip([-1, *moved], moved, [*moved[1:], len(starts)]):
            at = bisect_left(into, position)
            if at and into[at - 1] != preceding:
                seed(into[at - 1], position, length)
            if at < len(into) and into[at] < following:
                seed(position, into[at], length)
            into.insert(at, position)
        parent[small], members[large] = large, into
    return found


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words])
    # Without two equal stretches of a few words there is no run. Sums that agree by chance do no harm.
    sums = np.zeros(len(words) - _COMMON + 1, np.uint64)
    for at in range(_COMMON):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + numbers[at:at + len(sums)].astype(np.uint64)
    sums.sort()
    if not (sums[1:] == sums[:-1]).any():
        return []
    found = repetitions(*sorted_suffixes(numbers))
    return sorted((start, end - start, period) for (end, period), start in found.items()
                  if end - start >= max(LEAST_WORDS, LEAST_TIMES * period))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by one space."""
    if runs:
        starts, lengths, periods = np.array(runs).T
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, starts + periods, 1)
        np.add.at(depth, starts + lengths, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", into: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each whole text and the text with one copy of what they repeat.

    Words are separated by ASCII white space and numbered from 0. Null and
    empty texts have no runs and collapse to an empty text. Columns named like
    the new ones are replaced; all others and repeated rows are kept.
    """
    def make(part: pa.RecordBatch) -> list[pa.Array]:
        found, texts = [], []
        for value in part.column(text):
            words = (value.as_py() or "").encode().split()
            found.append(periodic_runs(words))
            texts.append(collapsed(words, found[-1]))
        columns = np.array([run for some in found for run in some], np.int64).reshape(-1, 3).T
        flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], [f.name for f in RUN])
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(texts, pa.string())]

    return with_columns(docs, {runs: T.ArrayType(RUN), into: T.StringType()}, make)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = find_runs(docs.select("doc_id", "text")).withColumn("_longest", longest)
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

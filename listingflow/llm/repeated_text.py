"""Remove passages that already occur earlier in the corpus, byte for byte.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller key, or earlier in the same document.

Every string of ``LENGTH`` bytes holds an anchor, the place of its smallest
hash of ``GRAM`` bytes, and equal strings hold it at the same place. So only
the surroundings of equal anchors are compared:

1. Anchors are dealt out by their hash. Where the whole surroundings of an
   anchor occur earlier, all of them are repeated.
2. Anchors whose surroundings agree only in part meet in a suffix sort: a merge
   sort in which two suffixes are compared by a binary search for their common
   extension on prefix hashes. Neighbours with a long enough extension and an
   equal left side are equal strings, which is confirmed on the bytes.

A frequent string can give very many anchors one hash. These are dealt out by
the ``SIDE`` bytes after the anchor and again by those before it, since every
string of ``LENGTH`` bytes holds one of the two in full. Where that still leaves
a crowd, the first place of each string is found by an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from listingflow.llm.rolling_hash import BASE, mixed, prefixes, stretches
from listingflow.plans.storage import require_checkpoint_dir

LENGTH = 100
GRAM = 32
LEFT = LENGTH - GRAM  # a string that holds an anchor begins at most so far before it
SIDE = LEFT // 2
#: Surroundings of up to so many anchors are sorted in one task's memory.
CROWD = 20_000
_PART = 1 << 20
_BATCH = 8192


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the least hash in every window, the first of equals. Windows are doubled until they are wide enough."""
    low = np.uint64((1 << 22) - 1)  # holds the place, and the hash keeps its upper bits
    least, have = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return (least & low).astype(np.int64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, the hashes there, and hashes of their surroundings."""
    places, grams, around = [], [], []
    for at in range(0, max(len(data) - LENGTH + 1, 0), _PART):  # parts overlap by all surroundings
        begin = max(at - LEFT, 0)
        part = data[begin:at + _PART + 2 * LENGTH]
        prefix = prefixes(part)
        starts = np.arange(len(part) - GRAM + 1)
        hashes = mixed(stretches(prefix, starts, starts + GRAM))
        strings = slice(at - begin, min(at + _PART, len(data) - LENGTH + 1) - begin)
        found = _least_places(hashes, LEFT + 1)[strings]
        found = found[np.flatnonzero(np.diff(found, prepend=-1))]
        left, right = np.minimum(found + begin, LEFT), np.minimum(len(data) - begin - found, LENGTH)
        sides = mixed((left * 1000 + right).astype(np.uint64))
        places.append(found + begin)
        grams.append(hashes[found])
        around.append(mixed(stretches(prefix, found - left, found + right) ^ sides))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    places, grams, around = map(np.concatenate, (places, grams, around))
    first = np.unique(places, return_index=True)[1]
    return places[first], grams[first], around[first]


def _common(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common extension of suffixes a and b, by binary search on their prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), rows.shape[1] - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = rows[a, middle] == rows[b, middle]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(hashes: np.ndarray, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of the suffixes within each group (groups are contiguous), equal ones as they came.

    All runs of a level are merged side by side: each suffix finds its place
    in the neighbouring run by binary search.
    """
    count = len(groups)
    first = np.maximum.accumulate(np.where(np.diff(groups, prepend=groups[:1] ^ 1) != 0, np.arange(count), 0))
    last = np.append(np.flatnonzero(np.diff(first)) + 1, count)[np.cumsum(np.diff(first, prepend=first[:1]) != 0)]
    order, own, width = np.arange(count), np.arange(count) - first, 1
    while width < (last - first).max(initial=0):
        run = own // width
        begin = first + (run ^ 1) * width
        low, high = np.minimum(begin, last), np.minimum(begin + width, last)
        begin, later = low.copy(), run % 2 == 1
        while (open_ := low < high).any():
            at = np.flatnonzero(open_)
            middle = (low[at] + high[at]) // 2
            a, b = order[at], order[middle]
            common = _common(hashes, a, b)
            ends = common == suffixes.shape[1]
            inside = np.minimum(common, suffixes.shape[1] - 1)
            x, y = suffixes[a, inside], suffixes[b, inside]
            after = np.where(ends, later[at], y < x)
            low[at], high[at] = np.where(after, middle + 1, low[at]), np.where(after, high[at], middle)
        place = first + run // 2 * 2 * width + own % width + low - begin
        order[place] = order.copy()
        width *= 2
    return order


def repeated_around(data: np.ndarray, lefts: np.ndarray, rights: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the surroundings of anchors repeat earlier ones of their group, as offsets [begin, end) from the anchor.

    ``data`` has a row of LEFT + LENGTH bytes for each anchor, which lies at
    column LEFT; ``lefts`` and ``rights`` tell how far the text reaches.
    """
    powers = np.array([pow(BASE, i, 1 << 64) for i in range(LENGTH)], np.uint64)
    sums = lambda side: np.concatenate([np.zeros((len(data), 1), np.uint64), np.cumsum((side + np.uint64(1)) * powers[:side.shape[1]], 1)], 1)
    right, left = sums(data[:, LEFT:].astype(np.uint64)), sums(data[:, :LEFT][:, ::-1].astype(np.uint64))
    order = suffix_order(right, data[:, LEFT:], groups)
    common = np.where(groups[order[1:]] == groups[order[:-1]], _common(right, order[1:], order[:-1]), -1)
    begin, end = np.full(len(data), LENGTH), np.full(len(data), -LEFT)
    block = np.empty(len(data), np.uint64)
    for offset in range(LEFT + 1):  # strings that begin so far before their anchor
        block[order] = np.concatenate([[0], np.cumsum(common < LENGTH - offset)])
        rows = np.flatnonzero((lefts >= offset) & (rights >= LENGTH - offset))
        strings = data[rows, LEFT - offset:LEFT - offset + LENGTH]
        _, first, inverse = np.unique(mixed(mixed(block[rows]) ^ left[rows, offset]), return_index=True, return_inverse=True)
        again = np.flatnonzero(first[inverse] != np.arange(len(rows)))
        if (strings[again] != strings[first[inverse[again]]]).any():  # two strings with one hash: compare the bytes
            named = np.concatenate([groups[rows, None].view(np.uint8), strings], 1)
            _, first, inverse = np.unique(named, axis=0, return_index=True, return_inverse=True)
            again = np.flatnonzero(first[inverse.ravel()] != np.arange(len(rows)))
        begin[rows[again]] = -offset
        end[rows[again]] = np.maximum(end[rows[again]], LENGTH - offset)
    return begin, end


def _key_columns(key: str, text: str) -> list[Column]:
    """_id, _key and _text of a document. Rows of equal key and text are one document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return [F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("_id"), F.xxhash64(key, whole).alias("_key"), whole.alias("_text")]


_SPAN = "_id long, _key long, begin long, end long"


def _anchor_rows(texts: DataFrame) -> DataFrame:
    schema = "_id long, _key long, at long, gram long, around long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [anchors(np.frombuffer(t.as_py().encode(), np.uint8)) for t in part.column("_text")]
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [np.concatenate(c).view(np.int64) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(row)), part.column("_key").take(pa.array(row)),
                                                  *map(pa.array, columns)], ["_id", "_key", "at", "gram", "around"])

    return texts.mapInArrow(run, schema)


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around the listed anchors of each text."""
    schema = "_id long, _key long, at long, gram long, left int, around binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, key, text, found in zip(*(batch.column(c) for c in ("_id", "_key", "_text", "_anchors"))):
                data, listed = text.as_py().encode(), found.values
                places = listed.field("at").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([name.as_py()] * len(places), pa.int64()), pa.array([key.as_py()] * len(places), pa.int64()),
                    listed.field("at"), listed.field("gram"), pa.array([min(a, LEFT) for a in places], pa.int32()),
                    pa.array([data[max(a - LEFT, 0):a + LENGTH] for a in places], pa.binary())],
                    ["_id", "_key", "at", "gram", "left", "around"])

    return texts.mapInArrow(run, schema)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among surroundings that come sorted by anchor hash and place; groups are kept whole."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        places = np.stack([table[c].to_numpy() for c in ("gram", "_id", "_key", "at")])
        table = table.take(pa.array(np.flatnonzero((places != np.roll(places, 1, 1)).any(0) | (np.arange(len(table)) == 0))))
        lefts, at = table["left"].to_numpy(), table["at"].to_numpy()
        around, data = table["around"].to_pylist(), np.zeros((len(table), LEFT + LENGTH), np.uint8)
        for row, (left, value) in enumerate(zip(lefts.tolist(), around)):
            data[row, LEFT - left:LEFT - left + len(value)] = np.frombuffer(value, np.uint8)
        rights = np.array([len(v) for v in around]) - lefts
        begin, end = repeated_around(data, lefts, rights, table["gram"].to_numpy())
        found = np.flatnonzero(begin < end)
        kept = table.select(["_id", "_key"]).take(pa.array(found)).combine_chunks()
        return pa.RecordBatch.from_arrays([kept["_id"].combine_chunks(), kept["_key"].combine_chunks(), pa.array((at + begin)[found]),
                                           pa.array((at + end)[found])], ["_id", "_key", "begin", "end"])

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= _BATCH:
            table = pa.Table.from_batches(waiting)
            grams = table["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            if whole:
                yield spans(table.slice(0, whole))
            waiting, rows = table.slice(whole).to_batches(), rows - whole
    if rows:
        yield spans(pa.Table.from_batches(waiting))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and digest of the strings that hold an anchor and the side by which it was dealt out."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            for name, key, at, left, after, around in zip(*(batch.slice(start, 500).column(c).to_pylist() for c in ("_id", "_key", "at", "left", "after", "around"))):
                least, most = (0, LEFT - SIDE) if after else (SIDE, LEFT)
                for offset in range(max(least, LENGTH - len(around) + left), min(most, left) + 1):
                    string = around[left - offset:left - offset + LENGTH]
                    out.append((name, key, at - offset, blake2b(string, digest_size=16).digest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 ["_id", "_key", "begin", "string"])


def _crowded_spans(around: DataFrame) -> DataFrame:
    """Repeated spans among the surroundings of anchors whose hash has a crowd."""
    after = F.expr(f"substring(around, left + {GRAM + 1}, {SIDE})")
    before = F.expr(f"substring(around, left - {SIDE - 1}, {SIDE})")
    sides = F.array(F.when(F.length("around") - F.col("left") >= GRAM + SIDE, F.struct(F.lit(True).alias("after"), F.xxhash64("gram", F.lit(1), after).alias("gram"))),
                    F.when(F.col("left") >= SIDE, F.struct(F.lit(False).alias("after"), F.xxhash64("gram", F.lit(0), before).alias("gram"))))
    dealt = (around.withColumn("_side", F.explode(F.array_compact(sides)))
             .select("_id", "_key", "at", "_side.gram", "left", "around", "_side.after").checkpoint())
    sizes = dealt.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    alone, crowds = sizes.where("n = 1"), sizes.where(F.col("n") > CROWD)
    few = dealt.join(alone.unionByName(crowds).select("gram"), "gram", "left_anti").drop("after")
    sorted_ones = _in_order(few).mapInArrow(_compared, _SPAN)
    strings = dealt.join(crowds.select("gram"), "gram", "left_semi").mapInArrow(_strings, "_id long, _key long, begin long, string binary")
    first = strings.groupBy("string").agg(F.min(F.struct("_id", "_key", "begin")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = strings.join(first, "string").where(F.struct("_id", "_key", "begin") > F.col("first"))
    return sorted_ones.unionByName(again.select("_id", "_key", "begin", (F.col("begin") + LENGTH).alias("end")))


def _in_order(around: DataFrame) -> DataFrame:
    return around.select("_id", "_key", "at", "gram", "left", "around").repartition("gram").sortWithinPartitions("gram", "_id", "_key", "at")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(_id, _key, begin, end): byte spans of ``texts`` that occur earlier; they may overlap."""
    require_checkpoint_dir(texts.sparkSession)
    key = ["_id", "_key"]
    alike = Window.partitionBy("gram", "around").orderBy(*key, "at")
    same = Window.partitionBy("gram")
    # Rows of one document that is listed twice share a rank, so they do not repeat each other.
    judged = (_anchor_rows(texts.select(*key, "_text")).repartition("gram").withColumn("place", F.rank().over(alike))
              .withColumn("mixed", F.min("around").over(same) != F.max("around").over(same))
              .withColumn("crowded", F.count(F.when(F.col("place") == 1, 1)).over(same) > CROWD)
              .where("place > 1 or mixed").checkpoint())
    whole = judged.where("place > 1").select(*key, F.greatest(F.col("at") - LEFT, F.lit(0)).alias("begin"), (F.col("at") + LENGTH).alias("end"))

    def around(rows: DataFrame) -> DataFrame:
        return _surroundings(texts.join(rows.groupBy(*key).agg(F.collect_set(F.struct("at", "gram")).alias("_anchors")), key))

    partly = judged.where("place = 1")
    spans = whole.unionByName(_in_order(around(partly.where("not crowded"))).mapInArrow(_compared, _SPAN))
    crowded = partly.where("crowded")
    return spans if crowded.isEmpty() else spans.unionByName(_crowded_spans(around(crowded)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("_text"), batch.column("_spans")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid:
                np.add.at(gone, spans.values.field("begin").to_numpy(), 1)
                np.add.at(gone, np.minimum(spans.values.field("end").to_numpy(), len(data)), -1)
                gone = np.cumsum(gone)
            gone = gone[:len(data)] > 0
            out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *columns], ["_row", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_bytes, n_removed, n_spans (removed runs) and the bytes that are kept.

    Texts count as UTF-8; a null text is empty. Keys order the documents, null
    first, and rows of equal key and text are judged alike. Columns named like
    the new ones are replaced.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept", text)
    row = F.struct(*(c for c in docs.columns if c not in new)).alias("_row")
    rows = docs.select(row, *_key_columns(key, text))
    on = ["_id", "_key"]
    spans = repeated_spans(rows).groupBy(*on).agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    joined = rows.join(spans, on, "left").select("_row", "_text", "_spans")
    schema = T.StructType([joined.schema["_row"], *(T.StructField(n, T.LongType()) for n in new[:3]), T.StructField("kept", T.BinaryType())])
    return joined.mapInArrow(_cut, schema).select("_row.*", *new[:4])


def without_repeats(spark, location: str) -> DataFrame:
    """What remains of every document once passages that occur earlier are removed."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

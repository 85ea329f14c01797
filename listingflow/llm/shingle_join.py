"""Group documents whose sets of word shingles have a Jaccard similarity of at least 3/4.

Signatures follow PartEnum: within a band of set sizes, the domain of shingles
is split into parts, and what a set holds in a subset of the parts is one
signature. Similar sets share a signature:

- Sets of up to 64 shingles use parts of one shingle, from rare to common. A
  set lacks at most a quarter of its shingles in a similar one, so the first
  quarter and one more must hold a common one.
- Sets of up to 256 shingles use parts of one or two, again from rare to common. A
  similar set differs in at most a third as many shingles, so all other parts agree.
- Larger sets use parts of one or two shingles, and the first 64 parts. Each
  agrees for sets at the threshold with a chance above 0.41, so that fewer than
  five agree about once in three billion pairs.

Only signatures count that leave enough others to agree, so that sets with no
more than a passage in common are never compared.

Equal sets are joined first and stand as one. Where few sets share a signature,
all that are apart are compared. Where many do, each is first compared with the
set that has the most company there; sets outside its group go on to the next,
until a round links few. What is then still apart there is dealt out by its
rarest shingles that other groups hold too. Only pairs meet that have enough
such shingles left, so copies that drifted too far apart are not compared.

Most pairs are told apart by sketches: a set's domain in about as many parts as
it has half shingles, one byte each. A shingle that only one set holds changes
one part, and similar sets of a and b shingles differ in at most (a + b) / 7.
Only pairs that pass are compared on their texts, which confirms every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from listingflow.llm.rolling_hash import mixed, prefixes, stretches
from listingflow.operators.graph import components
from listingflow.plans.storage import settled

WORDS = 5
SMALL = 64
#: Sets of over SMALL and up to so many shingles use all parts of their domain.
MEDIUM = 256
#: Larger sets use so many parts, and have at least COMMON_PARTS of them in common with a similar one.
PARTS = 64
COMMON_PARTS = 5
#: Signatures of up to so many sets compare all of them that the first round leaves apart.
FEW = 32
#: Size classes by natural logarithm: sizes within a class differ by about 3 %.
SIZE_CLASSES = 32
#: So many documents to compare are named to all tasks that read texts; more are joined.
NAMED = 1 << 19
_BLOCK_WORDS = 1 << 17


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words, A-Z in lower case; fewer words count as one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    found = []
    for at in range(0, max(len(words) - WORDS + 1, 1) if words else 0, _BLOCK_WORDS):
        data = np.frombuffer(b" ".join(words[at:at + _BLOCK_WORDS + WORDS - 1]), np.uint8)
        gaps = np.flatnonzero(data == 32)
        begins, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        if len(begins) >= WORDS:
            begins, ends = begins[:len(begins) - WORDS + 1], ends[WORDS - 1:]
        else:
            begins, ends = begins[:1], ends[-1:]
        found.append(mixed(stretches(prefixes(data), begins, ends)))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def signatures(items: np.ndarray) -> list[np.ndarray]:
    """Signatures of a set of hashes, for its own band of sizes and the next one if a similar set may lie there."""
    size, out = len(items), []
    if not size:
        return out
    band = 1 << (size - 1).bit_length()
    for top in [band] + [2 * band] * (4 * size > 3 * band):
        if top <= SMALL:
            out.append(mixed(items ^ np.uint64(top)))
            continue
        parts = (items >> np.uint64(32)) * np.uint64(top // 2) >> np.uint64(32)
        # Items are sorted, and so are their parts.
        first = np.flatnonzero(np.diff(parts, prepend=np.uint64(1 << 40)))
        content = np.add.reduceat(items, first)
        used = parts[first] < (PARTS if top > MEDIUM else top)
        out.append(mixed(content[used] ^ mixed(parts[first][used] * np.uint64(1 << 32) + np.uint64(top))))
    return out


def sketch(items: np.ndarray) -> bytes:
    """One byte for each part of the domain of hashes: the sum of what a set holds there."""
    parts = 1 << max(len(items).bit_length() - 1, 4)
    places = (items >> np.uint64(64 - parts.bit_length() + 1)).astype(np.int64)
    sums = np.zeros(parts, np.uint8)
    np.add.at(sums, places, mixed(items).astype(np.uint8))
    return sums.tobytes()


def may_be_similar(one: bytes, one_size: int, other: bytes, other_size: int) -> bool:
    """Whether the sketches of two sets leave it open that 3/4 of their shingles are common."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    if len(long) > len(short):
        long = long.reshape(len(short), -1).sum(axis=1, dtype=np.uint8)
    return 7 * np.count_nonzero(short != long) <= one_size + other_size


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, n_shingles, _set, _sketch, _signatures by band); texts without words have a null set."""
    schema = T.StructType([docs.schema[key], T.StructField("n_shingles", T.LongType()), T.StructField("_set", T.BinaryType()),
                           T.StructField("_sketch", T.BinaryType()), T.StructField("_signatures", T.ArrayType(T.ArrayType(T.LongType(), False), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches, marks = [], [], [], []
            for value in batch.column(1):
                items = shingles(value.as_py())
                sizes.append(len(items))
                # Two sums of differently mixed items name a set.
                names.append(np.array([items.sum(), mixed(items + np.uint64(1)).sum()], np.uint64).tobytes() if len(items) else None)
                sketches.append(sketch(items))
                marks.append(signatures(items))
            bands = [band.view(np.int64) for found in marks for band in found]
            lists = pa.array(np.concatenate([np.empty(0, np.int64), *bands]))
            for inner in (bands, marks):
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, inner)]).astype(np.int32)), lists)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                                              pa.array(sketches, pa.binary()), lists], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _similar(pairs: DataFrame) -> DataFrame:
    """The (one, other) pairs whose texts are similar enough; pairs with the same other follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, theirs = None, np.empty(0, np.uint64)
        for batch in batches:
            passed = []
            for own, hub in zip(batch.column(2), batch.column(3)):
                items = shingles(own.as_py())
                if last is None or hub != last:
                    last, theirs = hub, shingles(hub.as_py())
                both = len(np.intersect1d(items, theirs, assume_unique=True))
                passed.append(100 * both >= 75 * (len(items) + len(theirs) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["one", "other"]).filter(pa.array(passed, pa.bool_()))

    return pairs.mapInArrow(run, T.StructType([pairs.schema["one"], pairs.schema["other"]]))


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The (one, other) pairs whose sizes and sketches allow for enough common shingles."""
    for side in ("one", "other"):
        own = sketches.select(F.col("_rep").alias(side), F.col("n_shingles").alias(f"_{side}_size"), F.col("_sketch").alias(f"_{side}"))
        pairs = pairs.join(own, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("_one", "_one_size", "_other", "_other_size")]
            passed = pa.array([may_be_similar(*pair) for pair in zip(*columns)], pa.bool_())
            yield batch.select(["one", "other"]).filter(passed)

    fitting = pairs.where("4 * least(_one_size, _other_size) >= 3 * greatest(_one_size, _other_size)")
    return fitting.mapInArrow(run, T.StructType([pairs.schema["one"], pairs.schema["other"]]))


def _with_texts(rows: DataFrame, texts: DataFrame, few: bool) -> DataFrame:
    """``rows`` with the texts of their sets. Where they are few, all tasks that read texts know them, and no other text is moved."""
    return texts.join(F.broadcast(rows) if few else rows, "_rep")


def _linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> tuple[DataFrame, int]:
    """The similar ones of some (one, other) pairs, and their number."""
    close, count = settled(_close(pairs.distinct(), sketches))
    few = count <= NAMED // 2
    ones = _with_texts(close.withColumnRenamed("one", "_rep"), texts, few).select(F.col("_rep").alias("one"), "other", F.col("_text").alias("_one"))
    others = _with_texts(close.select(F.col("other").alias("_rep")).distinct(), texts, few).select(F.col("_rep").alias("other"), F.col("_text").alias("_other"))
    return settled(_similar(ones.join(others, "other").select("one", "other", "_one", "_other")))


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("one", "other")).alias("_rep"), F.struct("one", "other").alias("edge"))
    return components(ends, "_rep")


def _up_to(size: int) -> Column:
    """Whether a row's signatures are those for sets of up to ``size`` shingles."""
    return F.col("n_shingles") <= F.when(F.col("_band") == 0, size).otherwise(size // 2)


def _shingle_rows(crowd: DataFrame, texts: DataFrame, few: bool) -> DataFrame:
    """(_rep, _group, _size, _item): every shingle of the sets in ``crowd``."""
    rows = _with_texts(crowd, texts, few).select("_rep", "_group", "_text")
    schema = T.StructType([rows.schema["_rep"], rows.schema["_group"], T.StructField("_size", T.LongType()), T.StructField("_item", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                items = shingles(batch.column(2)[row].as_py()).view(np.int64)
                for part in (items[at:at + _BLOCK_WORDS] for at in range(0, len(items), _BLOCK_WORDS)):
                    same = pa.array(np.full(len(part), row))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same),
                                                      pa.array(np.full(len(part), len(items))), pa.array(part)], schema.names)

    return rows.mapInArrow(run, schema)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) * SIZE_CLASSES)


def _apart(marks: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The (one, other) pairs of different groups in crowded signatures that can have enough shingles in common.

    Shingles that no other group holds are left out, and the others ordered
    from rare to common. From the first one that two similar sets share, both
    have at least 3/7 of the sum of their sizes left.
    """
    placed = marks.where(F.col("_company") > FEW).join(groups, "_rep", "left")
    placed = placed.select("_signature", "_rep", F.coalesce("component", "_rep").alias("_group"))
    mixed_ones = placed.groupBy("_signature").agg(F.min("_group").alias("_least"), F.max("_group").alias("_most")).where("_least <> _most")
    crowd, count = settled(placed.join(mixed_ones.select("_signature"), "_signature", "left_semi").select("_rep", "_group").distinct())
    held, _ = settled(_shingle_rows(crowd, texts, count <= NAMED))
    shared = (held.groupBy("_item").agg(F.count(F.lit(1)).alias("_holders"), F.min("_group").alias("_least"), F.max("_group").alias("_most"))
              .where("_least <> _most").select("_item", "_holders"))
    common = Window.partitionBy("_rep").orderBy(F.desc("_holders"), "_item")
    left = held.join(shared, "_item").withColumn("_left", F.row_number().over(common)).where("4 * _left >= 3 * _size")
    # Sizes that a similar set with this first common shingle can have.
    fitting = F.sequence(_size_class(F.expr("(3 * _size + 3) div 4")), _size_class(F.expr("least(4 * _size div 3, (7 * _left - 3 * _size) div 3)")))
    offers, _ = settled(left.select("_item", "_rep", "_group", "_size", "_left", _size_class(F.col("_size")).alias("_own"), F.explode(fitting).alias("_their")))
    met = offers.groupBy("_item", F.col("_own").alias("_their"), F.col("_their").alias("_own")).agg(
        F.min("_group").alias("_least"), F.max("_group").alias("_most"), F.min("_size").alias("_smallest"), F.max(F.expr("7 * _left - 3 * _size")).alias("_room"))
    offers = (offers.join(met, ["_item", "_own", "_their"])
              .where("(_group <> _least or _group <> _most) and 7 * _left >= 3 * (_size + _smallest) and _room >= 3 * _size")
              .select("_item", "_own", "_their", "_rep", "_group", "_size", "_left"))
    others = offers.select("_item", F.col("_own").alias("_their"), F.col("_their").alias("_own"), F.col("_rep").alias("other"), F.col("_group").alias("_other_group"),
                           F.col("_size").alias("_other_size"), F.col("_left").alias("_other_left"))
    return (offers.join(others, ["_item", "_own", "_their"])
            .where("_group < _other_group and 7 * least(_left, _other_left) >= 3 * (_size + _other_size)")
            .select(F.col("_rep").alias("one"), "other"))


def _groups(marks: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """(_rep, component) of the sets that have links. ``marks`` lists the sets of each signature by place.

    In round n, the n-th set of each signature is compared with the later ones
    outside its group. From the second round on, signatures of a few sets
    compare all that are still apart. After a round with few links, so do the
    others, by single shingles. Few means that all pairs among so many sets
    are no more than the links before.
    """
    links, groups, place, before = None, None, 1, 0
    while True:
        placed = marks.where(F.col("_place") >= place)
        if groups is not None:
            placed = placed.join(groups, "_rep", "left")
        placed = placed.select("_signature", "_place", "_company", "_rep", (F.coalesce("component", "_rep") if groups is not None else F.col("_rep")).alias("_group"))
        turn = F.col("_place") == place
        turn = turn | (F.col("_company") <= FEW) if place == 2 else turn
        hubs = placed.where(turn).select("_signature", F.col("_rep").alias("other"), F.col("_group").alias("_theirs"), F.col("_place").alias("_before"))
        rest = placed.join(hubs, "_signature").where("_place > _before and _group <> _theirs")
        found, new = _linked(rest.select(F.col("_rep").alias("one"), "other"), sketches, texts)
        links, place = found if links is None else links.unionByName(found), place + 1
        if place > 2 and new * new <= before:
            return _components(links.unionByName(_linked(_apart(marks, groups, texts), sketches, texts)[0]))
        before += new
        groups = _components(links)


def _ordered(reps: DataFrame) -> DataFrame:
    """Signatures that sets share, of those that can be the first in common with a similar set."""
    bands = reps.select("_rep", "n_shingles", F.posexplode("_signatures").alias("_band", "_all"))
    # A similar set lacks at most a quarter of the shingles; it differs in at most a third as many, each in one part.
    least = (F.when(_up_to(SMALL), F.col("n_shingles") - F.expr("n_shingles div 4"))
             .when(_up_to(MEDIUM), F.greatest(F.size("_all") - F.expr("n_shingles div 3"), F.lit(1))).otherwise(COMMON_PARTS))
    marks = bands.select("_rep", "_band", least.alias("_least"), F.explode("_all").alias("_signature"))
    shared = marks.withColumn("_company", F.count(F.lit(1)).over(Window.partitionBy("_signature"))).where("_company > 1")
    common = Window.partitionBy("_rep", "_band").orderBy(F.desc("_company"), "_signature")
    return (shared.withColumn("_later", F.row_number().over(common)).withColumn("_popular", F.sum("_company").over(Window.partitionBy("_rep", "_band")))
            .where("_later >= _least").select("_rep", "_signature", "_popular"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that a document reaches over links, its own included.

    ``key`` should differ from row to row. Null and empty texts have no
    shingles and are linked with nothing; other columns are ignored.
    """
    sets, _ = settled(shingle_sets(docs, key, text))
    filled = sets.where(F.col("_set").isNotNull())
    reps = filled.groupBy("_set").agg(F.min(key).alias("_rep"), F.first("n_shingles").alias("n_shingles"), F.first("_signatures").alias("_signatures"),
                                      F.first("_sketch").alias("_sketch"))
    alike = Window.partitionBy("_signature")
    marks, _ = settled(_ordered(reps).withColumn("_place", F.row_number().over(alike.orderBy(F.desc("_popular"), "_rep")))
                       .withColumn("_company", F.count(F.lit(1)).over(alike)).where("_company > 1").drop("_popular"))
    sketches, _ = settled(reps.select("_rep", "n_shingles", "_sketch").join(marks.select("_rep"), "_rep", "left_semi"))
    texts = docs.select(F.col(key).alias("_rep"), F.col(text).alias("_text"))
    named = reps.select("_set", "_rep").join(_groups(marks, sketches, texts), "_rep", "left").select("_set", F.coalesce("component", "_rep").alias("component_id"))
    alone = sets.where(F.col("_set").isNull()).select(key, "n_shingles", F.col(key).alias("component_id"))
    return filled.join(named, "_set").select(key, "n_shingles", "component_id").unionByName(alone)


def near_duplicate_groups(spark, location: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return similar_groups(spark.read.parquet(f"{location}/documents.parquet"))

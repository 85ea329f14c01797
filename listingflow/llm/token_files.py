"""Token ids in compact files: canonical Huffman codes of limited length, in blocks that decode on their own.

Layout of a folder:

- ``blocks``: a Parquet table with one row per block, in ascending order of
  the key. A block holds whole documents: their keys and numbers of ids, the
  code bits of all ids (first bit highest), and the bit offset of every
  ``STEP``-th id, from which decoding can start.
- ``code``: the code length of every id. Canonical codes follow from the
  lengths: shorter codes first, then smaller ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from listingflow.llm.word_bpe import read_vocabulary, word_encoder
from listingflow.plans.storage import require_checkpoint_dir

LONGEST = 16
STEP = 128
BLOCK_IDS = 1 << 18
END_ID = 1


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit into codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    weights, from_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        weights = weights[merged]
        from_leaf.append(merged < len(leaves))
    taken = 2 * len(leaves) - 2
    for level in reversed(from_leaf):
        own = int(level[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """Canonical codes for given lengths, with a table that maps the next ``LONGEST`` bits to an id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        spans = 1 << (LONGEST - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (LONGEST - self.lengths[order])
        self.table = np.zeros(1 << LONGEST, np.int64)
        self.table[:int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Code bits of the ids, and the bit offset of every ``STEP``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        word = begins >> 5
        bits = self.codes[ids] << (64 - sizes - (begins & 31)).astype(np.uint64)
        # Codes never share a bit, so sums of their parts are exact in doubles.
        total = int(word[-1]) + 2 if len(ids) else 0
        words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), total)
        words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), total)
        return words.astype(">u4").tobytes()[:-(-int(ends[-1]) // 8) if len(ids) else 0], begins[::STEP].astype("<u4").tobytes()

    def decode(self, payload: bytes, offsets: bytes, count: int) -> np.ndarray:
        """The ids of a block; all stretches between offsets are decoded side by side."""
        data = np.frombuffer(payload + b"\0\0\0", np.uint8).astype(np.int64)
        ahead = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        out = np.zeros((STEP, len(at)), np.uint32)
        for step in range(STEP):
            if step == (count - 1) % STEP + 1:
                at = at[:-1]  # the last stretch may be shorter
            ids = self.table[ahead[at >> 3] >> (8 - (at & 7)) & 0xFFFF]
            out[step, :len(at)] = ids
            at = at + self.lengths[ids]
        return out.T.reshape(-1)[:count]


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """(key, ids): ids of every whole text and then ``end_id``, as little-endian 16-bit integers; null counts as empty."""
    schema = T.StructType([docs.schema[key], T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary)
        for batch in batches:
            coded = []
            for value in batch.column(1):
                ids = encode(value.as_py() or "")
                ids.append(end_id)
                coded.append(np.frombuffer(ids, "u4").astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(coded, pa.binary())], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each of the 65,536 possible ids occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write(encoded: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write (key, ids) rows in ascending key order. Reads ``encoded`` three times: store it first if it is dear."""
    lengths = code_lengths(_id_counts(encoded))
    encoded.sparkSession.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("keys", T.ArrayType(encoded.schema[key].dataType)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("payload", T.BinaryType()), T.StructField("offsets", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number = Code(lengths), 0

        def block(part, keys, texts):
            payload, offsets = code.encode(np.frombuffer(b"".join(texts), "<u2"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([keys], pa.list_(key_type)),
                pa.array([[len(t) // 2 for t in texts]], pa.list_(pa.int32())), pa.array([payload]), pa.array([offsets])], schema.names)

        keys, texts, size, part = [], [], 0, 0
        for batch in batches:
            key_type = batch.column(1).type
            for part, name, ids in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(name)
                texts.append(ids)
                size += len(ids) // 2
                if size >= BLOCK_IDS:
                    yield block(part, keys, texts)
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield block(part, keys, texts)

    ordered = encoded.repartitionByRange(key).sortWithinPartitions(key)
    (ordered.select(F.spark_partition_id(), key, "ids").mapInArrow(run, schema)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document: ids as little-endian 32-bit integers, start counts the ids before it."""
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{folder}/code").first().lengths), np.uint8)
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("_n").alias("_n")).select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_at"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.select("part", "block", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in"))
              .join(parts, "part").select("part", "block", (F.col("_at") + F.col("_in")).alias("start")))
    schema = T.StructType([T.StructField(key, blocks.schema["keys"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                keys, sizes, payload, offsets, start = (c[row] for c in batch.columns)
                sizes = sizes.values.to_numpy().astype(np.int64)
                ids, ends = code.decode(payload.as_py(), offsets.as_py(), int(sizes.sum())), np.cumsum(sizes)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(start.as_py() + ends - sizes), pa.array(texts, pa.binary())], schema.names)

    return blocks.join(starts, ["part", "block"]).select("keys", "sizes", "payload", "offsets", "start").mapInArrow(run, schema)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.as_py()) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64())], ["kept", "ids_crc32"])


def stored_tokens(spark, location: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and report each document as read back from them."""
    folder = folder or f"{require_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{location}/documents.parquet")
    encode_texts(docs, read_vocabulary()).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    write(spark.read.parquet(f"{folder}/encoded"), f"{folder}/tokens")
    back = read(spark, f"{folder}/tokens")
    kept = F.struct("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens")).alias("kept")
    rows = back.select(kept, "ids")
    schema = T.StructType([rows.schema["kept"], T.StructField("ids_crc32", T.LongType())])
    return rows.mapInArrow(_checksums, schema).select("kept.*", "ids_crc32")

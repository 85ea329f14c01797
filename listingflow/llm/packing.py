"""Pack documents into as few token sequences of a fixed length as possible.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths, so the plan is made from a small table of counts
whatever the size of the corpus:

1. Dominance reduction after Martello and Toth: for each length, a small set
   of pieces that dominates every other set with such a piece is packed for
   good. A set dominates another if the other's pieces can be grouped so that
   each group fits into the space of one piece of the first.
2. The remaining lengths are packed by best fit, longest first.

Pieces are then numbered within their length, in parallel, and take the place
the plan has for that number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from listingflow.llm.byte_bpe import encode_in_parts, encoding, read_ranks
from listingflow.plans.storage import require_checkpoint_dir

CAPACITY = 2048
END_ID = 0


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: all full but for the first, which takes what is left over."""
    first = total % capacity or min(total, capacity)
    return [first] + [capacity] * ((total - first) // capacity)


def token_pieces(docs: DataFrame, ranks: bytes, keys: tuple[str, ...] = ("doc_id",), text: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token pieces of every document: ``keys``, piece, start, length and the CRC-32 of the piece's ids.

    A document is its ids and then ``end_id``; a null text counts as empty.
    """
    schema = T.StructType([*(docs.schema[k] for k in keys), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for batch in batches:
            rows, made = [], []
            for row, value in enumerate(batch.column(len(keys))):
                ids = encode_in_parts(bpe, value.as_py() or "")
                ids.append(end_id)
                view, start = memoryview(ids), 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    rows.append(row)
                    made.append((piece, start, length, zlib.crc32(view[start:start + length])))
                    start += length
            numbers = np.array(made, np.int64).reshape(-1, 4)
            kept = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[:len(keys)]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(numbers[:, 0].astype(np.int32)), *(pa.array(numbers[:, i]) for i in (1, 2, 3))], schema.names)

    return docs.select(*keys, text).mapInArrow(run, schema)


class Plan:
    """Places for the pieces of each length. A slot gives consecutive pieces of one length a run of sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.starts = np.concatenate([[0], np.cumsum(self.left)])
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        slots: list[tuple[int, int, int, int]] = []
        self._slots = slots
        self._reduce()
        self._best_fit()
        self.slots = np.array(sorted(slots), np.int64).reshape(-1, 4)

    def _place(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        self._slots.append((self.starts[length] + self.used[length], sequence, each, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each

    def _largest(self, limit: int, taken: list[int]) -> int:
        """Largest length up to ``limit`` with a piece besides those ``taken``; 0 if there is none."""
        for length in np.flatnonzero(self.left[:limit + 1])[::-1] if limit > 0 else ():
            if self.left[length] > taken.count(length):
                return int(length)
        return 0

    def _least_sum(self, pieces: int, taken: list[int], above: int = 0) -> float:
        """Sum of the shortest ``pieces`` pieces longer than ``above``, besides those ``taken``."""
        total = 0
        for length in np.flatnonzero(self.left[above + 1:]) + above + 1:
            some = min(pieces, int(self.left[length]) - taken.count(length))
            total, pieces = total + some * int(length), pieces - some
            if not pieces:
                return total
        return float("inf")

    def _dominating(self, longest: int) -> list[int]:
        """A set with a piece of length ``longest`` that dominates all others with one, or an empty list."""
        room = self.capacity - longest
        second = self._largest(room, [longest])
        if not second:
            return [longest]
        if second == room or self._least_sum(2, [longest]) > room:
            return [longest, second]
        third = self._largest(room - second, [longest, second])
        if third and self._least_sum(3, [longest]) > room and self._least_sum(2, [longest], third) > room:
            return [longest, second, third]
        return []

    def _reduce(self) -> None:
        for longest in range(self.capacity, 0, -1):
            while self.left[longest] and (fixed := self._dominating(longest)):
                times = min(int(self.left[length]) // n for length, n in Counter(fixed).items())
                offset = 0
                for length in fixed:
                    self._place(length, self.sequences, times, 1, offset)
                    offset += length
                self.sequences += times

    def _best_fit(self) -> None:
        free: dict[int, list[tuple[int, int]]] = {}  # by room: runs of sequences (first, number)
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                room = min((r for r in free if r >= length), default=self.capacity)
                if room in free:
                    first, number = free[room].pop()
                    if not free[room]:
                        del free[room]
                else:
                    first, number = self.sequences, -(-count // (room // length))
                    self.sequences += number
                # The fullest sequence that fits stays the fullest, so it takes pieces until they no longer fit.
                each = min(room // length, count)
                filled = min(number, count // each)
                self._place(length, first, filled, each, self.capacity - room)
                for rest, at, runs in ((room - each * length, first, filled), (room, first + filled, number - filled)):
                    if rest and runs:
                        free.setdefault(rest, []).append((at, runs))

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and their numbers within the length."""
        at = self.starts[lengths] + numbers
        begin, sequence, each, offset = self.slots[np.searchsorted(self.slots[:, 0], at, "right") - 1].T
        return sequence + (at - begin) // each, offset + (at - begin) % each * lengths


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in it; lengths must lie between 1 and ``capacity``.

    Sequences are filled from 0 without gaps. Any other columns, nulls and
    repeated rows are kept: every row is a piece of its own.
    """
    require_checkpoint_dir(pieces.sparkSession)
    part, row = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    stored = pieces.checkpoint().select(F.struct(*pieces.columns).alias("_piece"), part, row,
                                        F.col("length").cast("long").alias("_length"))
    counts = stored.groupBy("_length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    plan = Plan({r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}, capacity)
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_length", "_part").orderBy("_row"))
    numbered = (stored.withColumn("_own", own).join(before, ["_length", "_part"])
                .select("_piece", "_length", (F.col("_before") + F.col("_own") - 1).alias("_number")))
    schema = T.StructType([numbered.schema["_piece"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)], schema.names)

    return numbered.mapInArrow(run, schema).select("_piece.*", "sequence_id", "offset")


def packed_documents(spark, location: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return pack(token_pieces(docs, read_ranks()))

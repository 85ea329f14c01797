"""Byte-level BPE encoding and decoding of whole texts by a rank file.

A long text is cut into overlapping chunks that are pre-tokenised in
parallel, each from its own start. Where two neighbours show the same
pre-token boundary inside their overlap, their pre-tokens agree from there
on, so the text can be cut at that boundary without changing any token. The
pieces between such boundaries are encoded independently and their ids are
joined in order. A text whose neighbours agree nowhere in an overlap (one
pre-token longer than the overlap) is encoded in one piece.

Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Split pattern of the public byte-level vocabularies: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 11
_WORD_END = re.compile(r"\w(?=[ \n])")
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Contents of a rank file in a tokenizer folder (default: TOKENIZER_DIR), sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def encode_in_parts(bpe: tiktoken.Encoding, text: str, part_chars: int = CHUNK_CHARS) -> array:
    """Ids of a text as 32-bit integers, encoded a part at a time so that memory stays near the ids' own size.

    White space after a word always starts a pre-token, so a cut there changes no id.
    """
    ids, at = array("I"), 0
    while at < len(text):
        cut = _WORD_END.search(text, at + part_chars) if len(text) > at + part_chars else None
        end = cut.end() if cut else len(text)
        ids.extend(bpe.encode_ordinary(text[at:end] if at or cut else text))
        at = end
    return ids


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with an array of token ids in place of the text.

    A null text counts as empty and gets an empty array. Strings of special
    tokens are ordinary text. Rows are independent: repeated rows, null or
    repeated keys and any other columns are kept as they are.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    keep = [c for c in docs.columns if c != text]
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    short = docs.where(length <= chunk_chars).select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    long = docs.where(length > chunk_chars).select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    # Equal rows are encoded once and repeated at the end, which gives every text a key of its own.
    long = (long.withColumn("_key", F.sha2(F.concat_ws("\n", F.to_json("_row"), "_text"), 256))
            .groupBy("_key").agg(F.first("_row").alias("_row"), F.first("_text").alias("_text"),
                                 F.count(F.lit(1)).cast("int").alias("_copies")))
    chunks = _chunks(long.select("_key", "_text"), chunk_chars, overlap_chars)
    cuts = _cuts(chunks, chunk_chars, overlap_chars)
    stitched = cuts.groupBy("_key").agg(F.bool_and(F.col("_from").isNotNull()).alias("_whole"))
    long = long.join(stitched, "_key")
    pieces = (chunks.join(cuts, ["_key", "_chunk"]).join(stitched.where("_whole"), "_key", "left_semi")
              .select("_key", "_chunk", F.expr("substring(_text, _from - _at + 1, coalesce(_to, 2147483647) - _from)")
                      .alias("_text")))
    pieces = _encoded(pieces, ranks, "_text", ids)
    joined = pieces.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("_chunk", ids))).alias("_pieces"))
    joined = joined.select("_key", F.flatten(F.col(f"_pieces.{ids}")).alias(ids))
    copied = F.explode(F.array_repeat("_row", F.col("_copies"))).alias("_row")
    from_pieces = long.where("_whole").select("_key", copied).join(joined, "_key").select("_row", ids)
    in_one = short.unionByName(long.where("not _whole").select(copied, "_text"))
    return _encoded(in_one, ranks, "_text", ids).unionByName(from_pieces).select("_row.*", ids)


def _encoded(rows: DataFrame, ranks: bytes, text: str, ids: str) -> DataFrame:
    """``rows`` with ``text`` replaced by its ids."""
    kept = [f for f in rows.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for part in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            lists = [bpe.encode_ordinary(t.as_py() or "") for t in part.column(part.schema.get_field_index(text))]
            columns = [part.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(pa.int32()))], schema.names)

    return rows.mapInArrow(run, schema)


def _chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """(_key, _chunk, _at, _text): overlapping chunks, dealt out evenly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column("_key"), batch.column("_text")):
                whole = value.as_py()
                for number, at in enumerate(range(0, len(whole), size)):
                    yield pa.RecordBatch.from_pydict(
                        {"_key": [key.as_py()], "_chunk": pa.array([number], pa.int32()), "_at": [at],
                         "_text": [whole[at:at + size + overlap]]})

    return texts.mapInArrow(run, "_key string, _chunk int, _at long, _text string").repartition("_key", "_chunk")


def boundaries(text: str, at: int, low: int, high: int) -> list[int]:
    """Pre-token starts in [low, high) that follow a visible character; ``text`` begins at position ``at``.

    After white space a cut could change how the white space itself splits.
    """
    starts = (m.start() for m in regex.finditer(SPLIT_PATTERN, text))
    return [at + s for s in starts if low <= at + s < high and s and not regex.match(r"\s", text[s - 1])]


def _cuts(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """(_key, _chunk, _from, _to): the part of the text that each chunk encodes; null where neighbours disagree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            seen = [boundaries(r["_text"], r["_at"], r["_at"], r["_at"] + size + overlap) for r in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("_key"), batch.column("_chunk"),
                pa.array([[b for b in s if b < r["_at"] + overlap] for r, s in zip(rows, seen)], pa.list_(pa.int64())),
                pa.array([[b for b in s if b >= r["_at"] + size] for r, s in zip(rows, seen)], pa.list_(pa.int64())),
            ], ["_key", "_chunk", "_head", "_tail"])

    found = chunks.mapInArrow(run, "_key string, _chunk int, _head array<long>, _tail array<long>")
    order = Window.partitionBy("_key").orderBy("_chunk")
    shared = F.array_min(F.array_intersect(F.lag("_tail").over(order), F.col("_head")))
    begun = found.select("_key", "_chunk", F.when(F.col("_chunk") == 0, F.lit(0)).otherwise(shared).alias("_from"))
    return begun.withColumn("_to", F.lead("_from").over(order))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column that joins the bytes of the ids; a null array gives no bytes."""
    schema = T.StructType([*encoded.schema.fields, T.StructField(into, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            joined = [b"".join(map(table.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)


def ids_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.concat_ws(" ", F.col(ids).cast("array<string>")), 256)


def token_digests(spark, location: str) -> DataFrame:
    """Encode and decode every document: number of ids, digest of the ids and of the decoded bytes."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs, ranks), ranks)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest().alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))

"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, every window of ``WINDOW`` runs keeps
its smallest hash (the rightmost of equals), and a fingerprint lists the kept
hashes with their positions. Two documents that share a passage of ``GRAM +
WINDOW - 1`` words therefore share a hash, and the positions tell where.
In a stretch of over ``LONGEST_WORD`` characters without white space, a word of
that length begins at every character, so that matches do not depend on where
the stretch begins.

Hashes have 40 bits and positions 24, in one number that sorts by hash and
then from right to left. In texts of over 16.7 million words, positions start
again from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRAM = 5
WINDOW = 16  # a power of two
LONGEST_WORD = 16
_WORDS = r"(?=(S{1,%d}))(?:(?<!S)S{1,%d}(?!S)|S)".replace("S", r"[^ \t\n\x0B\f\r]") % (LONGEST_WORD, LONGEST_WORD)
_POSITIONS = (1 << 24) - 1
#: Documents in one block of neighbours, and the most blocks.
BLOCK_DOCUMENTS = 1000
MOST_BLOCKS = 100_000


def with_marks(docs: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with the fingerprint of a text column as an array of numbers; null and empty texts have none."""
    out = docs.withColumn("_w", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORDS)))
    hashed = F.transform("_w", lambda w, i: F.xxhash64(w, *(F.get("_w", i + k) for k in range(1, GRAM))).bitwiseAND(~_POSITIONS)
                         .bitwiseOR(F.lit(_POSITIONS) - i.bitwiseAND(_POSITIONS)))
    whole = lambda array, length: F.slice(array, 1, F.greatest(F.size(array) - (length - 1), F.lit(1)))
    out = out.withColumn("_h", hashed).withColumn("_m", whole("_h", GRAM)).drop("_w", "_h")
    step = 1
    while step < WINDOW:  # the least of 2, 4, 8, ... neighbours
        out = out.withColumn("_m", _with_later("_m", step))
        step *= 2
    return out.withColumn(into, F.array_distinct(whole("_m", WINDOW))).drop("_m")


def _with_later(array: str, step: int) -> Column:
    """Each element or the one ``step`` places after it, whichever is less."""
    return F.transform(array, lambda x, i: F.least(x, F.get(array, i + step)))


def as_text(marks: str) -> Column:
    """hash:position pairs, comma-joined in order of position."""
    return F.concat_ws(",", F.transform(marks, lambda m: F.concat(
        F.hex(F.shiftrightunsigned(m, 24)), F.lit(":"), (_POSITIONS - m.bitwiseAND(_POSITIONS)).cast("string"))))


def likeness(one: str, other: str) -> Column:
    """Shared hashes of two fingerprints by all their hashes, from 0 to 1; two empty ones are alike."""
    hashes = [F.transform(marks, lambda m: F.shiftrightunsigned(m, 24)) for marks in (one, other)]
    every = F.size(F.array_union(*hashes))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(*hashes)) / every)


def with_next(docs: DataFrame, key: str, order: list[str], take: list[str]) -> DataFrame:
    """``docs`` with the columns ``take`` of the next row by (key, order) as next_*; after the last comes the first.

    The keys are cut into blocks at quantiles. Each block is sorted on its own
    and gets a copy of the row that begins the block after it. Null keys come
    first. Keys should mostly differ: rows of one key share a block.
    """
    rows = docs.select(key).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("least")).first()
    blocks = min(MOST_BLOCKS, rows.n // BLOCK_DOCUMENTS + 1)
    marks = [rows.least if rows.least is not None else 0]
    if blocks > 1 and rows.least is not None:
        marks += docs.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    marks = sorted(set(marks))
    bounds = F.split(F.lit(",".join(map(str, marks))), ",").cast("array<long>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(marks).bit_length()))))
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= F.col(key), at + step).otherwise(at))
    placed = docs.withColumn("_block", block)
    begins = F.col(key).isNull() | (F.get(bounds, "_block") == F.col(key))
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("_block") + len(marks) - 1) % len(marks)).alias("block"), F.lit(True).alias("guest"))
    placed = placed.withColumn("_in", F.explode(F.when(begins, F.array(own, guest)).otherwise(F.array(own)))).drop("_block")
    following = Window.partitionBy("_in.block").orderBy("_in.guest", F.asc_nulls_first(key), *order)
    return placed.withColumns({f"next_{c}": F.lead(c).over(following) for c in take}).where("not _in.guest").drop("_in")


def edited_fingerprints(spark, location: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, whose second half comes from the next document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_marks(docs, "text", "marks"), "doc_id", ["text"], ["text", "marks"])
    half = F.expr("n_chars div 2").cast("int")
    edited = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    edited = with_marks(edited.drop("text", "next_text"), "edited", "edited_marks")
    return edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("marks").alias("fingerprint"),
                         as_text("edited_marks").alias("edited_fingerprint"), likeness("marks", "edited_marks").alias("near_edited"),
                         likeness("marks", "next_marks").alias("near_next"))

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last return documents. ``run`` stores every stage's result as Parquet in the
shared folder of ``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.llm import byte_bpe, packing, personal_data, quality_rules, repeated_text, shingle_join
from listingflow.llm.batches import with_columns
from listingflow.plans.storage import require_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    groups = shingle_join.similar_groups(docs.where("doc_id is not null"))
    spare = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document or earlier in the same one; drop documents that are cut whole."""
    left = repeated_text.cut_repeats(docs.withColumn("_text_given", F.col("text").isNotNull())).where("n_removed = 0 or n_removed < n_bytes")

    def decoded(part: pa.RecordBatch) -> list[pa.Array]:
        # A cut can fall inside a character; what is left of it does not decode and goes too.
        return [pa.array([kept.as_py().decode("utf-8", "ignore") if given.as_py() else None
                          for kept, given in zip(part.column("kept"), part.column("_text_given"))], pa.string())]

    return _with_length(with_columns(left, {"text": T.StringType()}, decoded), docs)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the kind of personal data in its place."""
    return _with_length(personal_data.mask(docs, personal_data.train_tagger(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(packing.token_pieces(docs, byte_bpe.read_ranks()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

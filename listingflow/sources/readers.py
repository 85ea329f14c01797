"""Read the six raw sources with their declared schemas.

A source is a Parquet file or folder named after it under a location
(``<location>/<name>.parquet``), or a catalog table of any name. A declared
column missing from any of its files is an error: a silent NULL column would
change every downstream result.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.functions.scalar import key_to_string_typed
from listingflow.schemas import AUDITED_SCHEMAS, SOURCE_SCHEMAS, TEXT_KEYS

SOURCE_NAMES = list(SOURCE_SCHEMAS)
DECLARED = SOURCE_SCHEMAS | AUDITED_SCHEMAS
#: One task reads the footers of so many files.
FOOTERS = 200


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


@dataclass(frozen=True)
class Sources:
    """The six raw inputs of a refresh, as DataFrames with declared schemas."""

    adverts: DataFrame
    result_pages: DataFrame
    scrape_loads: DataFrame
    additional_duplicates: DataFrame
    upload_duplicates: DataFrame
    upload_distinct: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_NAMES}


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _missing_by_file(spark: SparkSession, files: list[str], columns: list[str]) -> list[tuple[str, list[str]]]:
    """The first few files that lack some of the columns, with what they lack.

    Footers are read in tasks, where Arrow knows the storage. Otherwise Spark
    opens the files one by one.
    """
    try:
        pyarrow.fs.FileSystem.from_uri(files[0])
    except pa.ArrowInvalid:
        lacking = ((file, sorted(set(columns) - set(spark.read.parquet(file).columns))) for file in files)
        return [found for found in lacking if found[1]][:5]

    def run(batches):
        for batch in batches:
            files, lacking = batch.column(0).to_pylist(), []
            for file in files:
                storage, path = pyarrow.fs.FileSystem.from_uri(file)
                lacking.append(sorted(set(columns) - set(pq.read_schema(path, filesystem=storage).names)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lacking, pa.list_(pa.string()))], ["file", "lacking"])

    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(-(-len(files) // FOOTERS))
    found = listed.mapInArrow(run, "file string, lacking array<string>").where(F.size("lacking") > 0)
    return [tuple(row) for row in found.take(5)]


def check_files(df: DataFrame, name: str) -> None:
    """Raise ``MissingColumnError`` if any Parquet file behind ``df`` lacks a declared column of ``name``.

    Spark takes a folder's schema from one file and reads NULL for what others
    lack, so a folder passes or fails by the order of its files. Partition
    columns are not in the files and are not looked for. Of a single file the
    schema is known already.
    """
    files = df.inputFiles()
    if len(files) > 1:
        in_path = {part.split("=")[0] for part in files[0].split("/")[:-1] if "=" in part}
        missing = _missing_by_file(df.sparkSession, files, [c for c in DECLARED[name].names if c not in in_path])
        if missing:
            raise MissingColumnError(f"source {name} lacks declared columns: "
                                     + "; ".join(f"{', '.join(columns)} in {file}" for file, columns in missing))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df``, in declared order and types."""
    declared: T.StructType = DECLARED[name]
    physical = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in physical]
    if missing:
        raise MissingColumnError(f"source {name} lacks declared columns {missing}")
    text_keys = set(TEXT_KEYS.get(name, []))
    cols = []
    for f in declared.fields:
        if physical[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif f.name in text_keys:
            cols.append(key_to_string_typed(f.name, physical[f.name]).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source with its declared schema.

    File footers are consulted first (no data is read) to check that every
    declared column exists in every file; when the physical types already
    match, the read itself uses the declared schema so that Parquet pruning
    and pushdown apply.
    """
    path = source_path(location, name)
    physical = spark.read.parquet(path)
    check_files(physical, name)
    declared: T.StructType = DECLARED[name]
    types = {f.name: f.dataType for f in physical.schema.fields}
    if all(types.get(f.name) == f.dataType for f in declared.fields):
        return spark.read.schema(declared).parquet(path)
    return conform(physical, name)


def read_catalog_source(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Source ``name`` from a catalog table, with its declared columns; a missing table or column is an error."""
    try:
        stored = spark.table(table)
        sound = conform(stored, name)
    except AnalysisException as missing:
        if missing.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise MissingColumnError(f"source {name}: there is no table {table}") from missing
    if all(file.endswith(".parquet") for file in stored.inputFiles()):
        check_files(stored, name)
    return sound


def read_catalog_sources(spark: SparkSession, tables: dict[str, str]) -> Sources:
    """The six sources from the catalog tables that ``tables`` names for them."""
    unnamed = [name for name in SOURCE_NAMES if name not in tables]
    if unnamed:
        raise ValueError(f"no catalog table is configured for {', '.join(unnamed)}")
    return Sources(**{name: read_catalog_source(spark, tables[name], name) for name in SOURCE_NAMES})


class LazySources:
    """The six sources under one location, each read (footer check included) on first use."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location, self._frames = spark, location, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self._spark, self._location, name)
        return self._frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_NAMES}


def read_sources(spark: SparkSession, location: str) -> LazySources:
    """All six sources of ``location``; each is opened only when a model uses it."""
    return LazySources(spark, location)


def scan_scrape_sources(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Adverts, result pages and loads."""
    return tuple(read_source(spark, location, n) for n in ("adverts", "result_pages", "scrape_loads"))


def scan_review_sources(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Reviewer verdicts and reviewer-confirmed memberships."""
    return tuple(read_source(spark, location, n) for n in ("upload_distinct", "upload_duplicates"))


def scan_additional_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "additional_duplicates")

"""Refresh from catalog tables, and publish every layer under fixed names in the catalog.

Staging models are published as views over the source tables, all others as
tables. A run first writes all its tables into a folder of its own. Only when
every model has succeeded are the names pointed at the new state, which moves
no data; if that fails half-way, each name gets its previous state back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.context import RunContext
from listingflow.functions.scalar import MICROS_PER_DAY, audit_expressions
from listingflow.plans.models import MODEL_LAYERS, ModelGraph
from listingflow.plans.refresh import (
    FACT, REREAD, VIEW_LAYERS, RunFailed, check_fact_grain, publish_table, run_folder, store_code_state, table_path)
from listingflow.schemas import ADVERT_COLUMNS, PAGE_COLUMNS, TEXT_KEYS
from listingflow.sources.readers import read_catalog_sources

#: Models under their own names; the combined memberships only serve other models.
PUBLISHED = {name: layer for name, layer in MODEL_LAYERS.items() if layer != "intermediate"}
#: The source behind each staging view.
STAGED_FROM = {
    "stage_listings": "adverts", "stage_result_pages": "result_pages", "stage_scrape_loads": "scrape_loads",
    "stage_reviewed_duplicates": "upload_duplicates", "stage_additional_duplicates": "additional_duplicates",
    "stage_distinct_verdicts": "upload_distinct",
}


def _text(column: str, kind: T.DataType) -> str:
    """A key as text; fractional types go through whole numbers."""
    whole = f"CAST({column} AS BIGINT)" if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)) else column
    return f"CAST({whole} AS STRING)"


def staging_query(spark: SparkSession, name: str, table: str, ctx: RunContext) -> str:
    """The SQL of a staging view: the same columns and rows as the staging model over that table."""
    kinds, stamps = {f.name: f.dataType for f in spark.table(table).schema}, ", ".join(audit_expressions(ctx))
    if name == "stage_listings":
        code, *others = ADVERT_COLUMNS
        return f"SELECT {_text(code, kinds[code])} AS {code}, {', '.join(others)}, {stamps} FROM {table}"
    if name == "stage_result_pages":
        return f"SELECT {', '.join(PAGE_COLUMNS)}, {stamps} FROM {table}"
    if name == "stage_scrape_loads":
        day = f"date_from_unix_date(CAST(floor(unix_micros(inserted_at) / {MICROS_PER_DAY}) AS INT))"
        return f"SELECT load_id, schema_name, status, {day} AS dlt_scrape_date, schema_version_hash, {stamps} FROM {table}"
    one, other = TEXT_KEYS.get(STAGED_FROM[name], ["property_code", "duplicate_group_id"])
    keys = f"{_text(one, kinds[one])} AS {one}, {_text(other, kinds[other])} AS {other}"
    return (f"SELECT sha2(concat({one}, '_', {other}), 256) AS ID, {one}, {other}, _dlt_load_id, _dlt_id, {stamps} "
            f"FROM (SELECT DISTINCT {keys}, _dlt_load_id, _dlt_id FROM {table})")


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    """Entries of a catalog object's description, such as its location or a view's text."""
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name}


def _point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Let a table name stand for the Parquet files of a folder; files of earlier states stay where they are."""
    stored = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == stored.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=stored)


def switch_names(spark: SparkSession, views: dict[str, str], tables: dict[str, str]) -> None:
    """Point view names at queries and table names at folders: all of them, or none if one fails."""
    undo = []
    try:
        for name, query in views.items():
            before = _described(spark, name)["View Text"] if spark.catalog.tableExists(name) else None
            undo.append((name, "VIEW", before))
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        for name, folder in tables.items():
            before = _described(spark, name)["Location"] if spark.catalog.tableExists(name) else None
            undo.append((name, "TABLE", before))
            _point_table(spark, name, folder)
    except Exception:
        for name, kind, before in reversed(undo):
            if before is None:
                spark.sql(f"DROP {kind} IF EXISTS {name}")
            elif kind == "VIEW":
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {before}")
            else:
                _point_table(spark, name, before)
        raise


def _write_tables(spark: SparkSession, graph: ModelGraph, folder: str) -> dict[str, str]:
    """Store every model that is published as a table; (name: folder)."""
    written = {}
    for name, layer in MODEL_LAYERS.items():
        if layer in VIEW_LAYERS:
            continue
        df, path = graph[name], table_path(folder, name)
        # The date stays an ordinary column, in its place. Rows of one date share few files, which readers of a date can skip by.
        publish_table(df.hint("rebalance", "dlt_scrape_date") if name == FACT else df, path)
        if name == FACT:
            check_fact_grain(spark, path)
        if name in REREAD:
            graph.replace(name, spark.read.parquet(path))
        if name == FACT:
            store_code_state(graph, folder)
        if name in PUBLISHED:
            written[name] = path
    return written


def refresh_catalog(spark: SparkSession, tables: dict[str, str], target: str, ctx: RunContext) -> DataFrame:
    """Rebuild all models from the catalog tables that ``tables`` names for the six sources, and publish them.

    Files go to a new folder under ``target``, names to the schemas staging,
    curated and reporting. Returns (layer, name, kind, rows, column_count) of
    every published name, as read back by name. If a source table or a declared
    column is missing, or any model fails, all names keep what they stood for.
    """
    folder = run_folder(target, ctx)
    try:
        graph = ModelGraph(read_catalog_sources(spark, tables), ctx)
        views = {f"staging.{name}": staging_query(spark, name, tables[source], ctx) for name, source in STAGED_FROM.items()}
        written = _write_tables(spark, graph, folder)
        for layer in sorted(set(PUBLISHED.values())):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        switch_names(spark, views, {f"{PUBLISHED[name]}.{name}": path for name, path in written.items()})
    except Exception as failure:
        raise RunFailed(f"refresh {ctx.job_id} failed: {failure}", folder) from failure
    return published_names(spark)


def published_names(spark: SparkSession) -> DataFrame:
    """What readers find under each published name."""
    found = None
    for name, layer in PUBLISHED.items():
        stored = spark.table(f"{layer}.{name}")
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit("view" if layer in VIEW_LAYERS else "table").alias("kind"),
            "rows", F.lit(len(stored.columns)).cast("long").alias("column_count"))
        found = row if found is None else found.unionByName(row)
    return found

"""Rebuild and publish every model under one run id, with a per-model run report.

Each attempt writes into a new folder under ``<target>/runs``. Readers find
the published tables through the newest pointer in ``<target>/current``,
which is added only after every model succeeded, so a failing run leaves the
previous tables in place, whatever its job id. The snapshot fact table is written partitioned by
scrape date and read back, so later models read the stored table instead of
recomputing it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listingflow.context import ModelResult, RunContext
from listingflow.plans.models import MODEL_INPUTS, MODEL_LAYERS, SIDE_TABLES, ModelGraph
from listingflow.plans.storage import in_model_order
from listingflow.sources.readers import Sources, read_sources

FACT = "listing_snapshots"
VIEW_LAYERS = {"staging"}
# Models re-read from storage after publishing because later models use them.
REREAD = {"listing_snapshots", "duplicate_status", "combine_memberships", "distinct_pairs",
          "listings_added", "listings_removed"}


class RunFailed(RuntimeError):
    """Raised after the run report is written when any model failed. ``folder`` holds the report."""

    def __init__(self, message: str, folder: str):
        super().__init__(message)
        self.folder = folder


def run_folder(target: str, ctx: RunContext) -> str:
    """A new folder for every attempt, so that a run never writes into what readers see."""
    return f"{target.rstrip('/')}/runs/{ctx.job_id}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{MODEL_LAYERS.get(name, 'extra')}/{name}"


def publish_view(df: DataFrame, name: str) -> None:
    """Staging models are views: named, not stored."""
    df.createOrReplaceTempView(name)


def publish_table(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Replace the table at ``path`` in full; return the number of rows written (counted while writing).

    A table partitioned by a column is first rebalanced on that column: rows
    of one partition value meet in few tasks, and the adaptive planner splits
    a large value and merges small ones to its advisory size, so each folder
    gets a few files of a reasonable size instead of one file per task.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def check_fact_grain(spark: SparkSession, path: str) -> None:
    """One row per (scrape date, code), checked on the written table before it is published."""
    stored = spark.read.parquet(path)
    bad = (stored.groupBy("dlt_scrape_date", "property_code").count()
           .where(F.col("count") > 1).limit(1).count())
    if bad:
        raise ValueError("listing_snapshots has more than one row for some (date, code)")


def store_code_state(graph: ModelGraph, folder: str) -> None:
    """Store the state of codes beside the fact table, for the models that need codes' first and latest rows."""
    path = table_path(folder, "code_state")
    publish_table(graph["code_state"], path)
    graph.replace("code_state", graph.sources.adverts.sparkSession.read.parquet(path))


def _count_view(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def build_models(spark: SparkSession, sources: Sources, folder: str, ctx: RunContext,
                 models: list[str] | None = None) -> list[ModelResult]:
    """Build and store every model in dependency order; never raises for a model failure.

    Staging views are created last, once every model has succeeded.
    """
    views: dict[str, DataFrame] = {}
    graph = ModelGraph(sources, ctx)
    results: list[ModelResult] = []
    failed: set[str] = set()
    for name in models or list(MODEL_LAYERS):
        started = time.monotonic()
        blocked = [m for m in MODEL_INPUTS[name] if m in failed]
        if blocked:
            failed.add(name)
            results.append(ModelResult(name, "skipped", message=f"input failed: {', '.join(blocked)}"))
            continue
        try:
            df = graph[name]
            if MODEL_LAYERS[name] in VIEW_LAYERS:
                views[name] = df
                rows, path = _count_view(df), None
            else:
                path = table_path(folder, name)
                rows = publish_table(df, path, partition_by="dlt_scrape_date" if name == FACT else None)
                if name == FACT:
                    check_fact_grain(spark, path)
                if name in REREAD:
                    graph.replace(name, spark.read.parquet(path).select(*df.columns))
                if name == FACT:
                    store_code_state(graph, folder)
            results.append(ModelResult(name, "success", rows=rows,
                                       seconds=time.monotonic() - started, path=path))
        except Exception as exc:  # reported per model, then the run is failed as a whole
            failed.add(name)
            results.append(ModelResult(name, "error", seconds=time.monotonic() - started,
                                       message=f"{type(exc).__name__}: {exc}"))
    for name in SIDE_TABLES if models is None and not failed else ():
        try:
            publish_table(graph[name], table_path(folder, name))
        except Exception as exc:  # reported only when it fails, and then fails the run
            failed.add(name)
            results.append(ModelResult(name, "error", message=f"{type(exc).__name__}: {exc}"))
    if not failed:
        for name, df in views.items():
            publish_view(df, name)
    return results


def run_report_frame(spark: SparkSession, results: list[ModelResult]) -> DataFrame:
    run_status = "success" if all(r.status == "success" for r in results) else "error"
    rows = [(r.model, r.status, r.rows, float(r.seconds), r.message, run_status) for r in results]
    return spark.createDataFrame(
        rows, "model string, status string, rows bigint, seconds double, message string, run_status string")


def switch_current(spark: SparkSession, target: str, ctx: RunContext, folder: str) -> None:
    """Point readers at a run's folder. Pointers are added, never replaced, and the newest counts."""
    (spark.createDataFrame([(ctx.job_id, folder, time.time_ns())], "job_id string, folder string, switched_at long")
     .coalesce(1).write.mode("append").json(f"{target.rstrip('/')}/current"))


def current_folder(spark: SparkSession, target: str) -> str | None:
    """The folder that readers see; None where nothing is published. Storage errors are raised."""
    try:
        pointers = spark.read.schema("folder string, switched_at long").json(f"{target.rstrip('/')}/current")
        row = pointers.orderBy(F.desc("switched_at")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["folder"] if row else None


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A published table, with its columns in the order in which the model gives them."""
    folder = current_folder(spark, target)
    if folder is None:
        raise FileNotFoundError(f"nothing published under {target}")
    stored = spark.read.parquet(table_path(folder, name))
    return in_model_order(stored) if name == FACT else stored


def replace_table(spark: SparkSession, df: DataFrame, target: str, name: str, ctx: RunContext) -> DataFrame:
    """Publish one table by itself under ``target``: written to a new folder first, then readers are switched to it."""
    folder = run_folder(target, ctx)
    publish_table(df, table_path(folder, name))
    switch_current(spark, target, ctx, folder)
    return read_published(spark, target, name)


def run_refresh(spark: SparkSession, location: str, target: str, ctx: RunContext,
                sources: Sources | None = None) -> tuple[list[ModelResult], DataFrame]:
    """Build everything, write the run report, switch readers if all succeeded.

    Returns the per-model results and the report. Raises ``RunFailed`` after
    the report is written when a model failed (a failure is never reported
    as success).
    """
    started, folder = time.monotonic(), run_folder(target, ctx)
    try:
        sources = sources or read_sources(spark, location)
        results = build_models(spark, sources, folder, ctx)
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        results = [ModelResult(name, "error" if not MODEL_INPUTS[name] else "skipped",
                               seconds=time.monotonic() - started,
                               message=message if not MODEL_INPUTS[name] else "input failed")
                   for name in MODEL_LAYERS]
    report = run_report_frame(spark, results)
    report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_run_report")
    if any(r.status != "success" for r in results):
        raise RunFailed(f"refresh {ctx.job_id} failed: " + "; ".join(
            f"{r.model}: {r.message}" for r in results if r.status == "error"), folder)
    switch_current(spark, target, ctx, folder)
    return results, report


def refresh_all(spark: SparkSession, location: str, target: str, ctx: RunContext) -> DataFrame:
    """Rebuild and publish all sixteen models; return the manifest (model, rows, dbt_job_id)."""
    results, _ = run_refresh(spark, location, target, ctx)
    return spark.createDataFrame([(r.model, r.rows, ctx.job_id) for r in results],
                                 "model string, rows bigint, dbt_job_id string")


def run_report(spark: SparkSession, location: str, target: str, ctx: RunContext) -> DataFrame:
    """Run a refresh and return its report; on failure the report is written, then the error raised."""
    _, report = run_refresh(spark, location, target, ctx)
    return report

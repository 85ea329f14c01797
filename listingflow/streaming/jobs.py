"""Streaming jobs over the raw sources.

Both jobs drain file streams with ``trigger(availableNow=True)`` into file
sinks with checkpoints, then act on what arrived. File sinks are
exactly-once, so a job stopped at any point resumes from its checkpoints
without losing or doubling rows. No driver callback (``foreachBatch``) is
used: the follow-up work is ordinary batch Spark on the drained data.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import scrape_date
from listingflow.plans.refresh import run_refresh
from listingflow.plans.storage import read_if_present
from listingflow.plans.upsert import read_snapshots, upsert_snapshot_dates
from listingflow.schemas import SOURCE_SCHEMAS
from listingflow.sources.readers import Sources, check_files, conform, source_path

DATE = "dlt_scrape_date"
ARRIVED = "_arrived"


def source_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A file stream of one source: every Parquet file named ``<name>.parquet`` or inside that folder.

    Files that have arrived must hold every declared column, or nothing is consumed.
    """
    arrived = spark.read.option("recursiveFileLookup", "true").parquet(source_path(location, name))
    conform(arrived, name)
    check_files(arrived, name)
    return (spark.readStream.schema(SOURCE_SCHEMAS[name])
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(f"{location.rstrip('/')}/{name}.parquet"))


def drain(stream: DataFrame, sink: str, checkpoint: str, partition_by: str | None = None) -> None:
    """Consume everything available now into a Parquet sink, then stop."""
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    (writer.partitionBy(partition_by) if partition_by else writer).start().awaitTermination()


def refresh_on_new_load(spark: SparkSession, location: str, target: str, ctx: RunContext) -> DataFrame:
    """Watch the load table as a stream; rebuild every model when a load not yet covered arrives.

    Consumed loads land in ``<target>/_stream/loads``. The loads covered by
    successful rebuilds are recorded in ``<target>/_stream/covered``,
    added only after the rebuild succeeded: a failed rebuild leaves them
    uncovered, so the next run rebuilds again. Any new load triggers a full
    rebuild, even for an old date, because history is not append-only.
    Returns the consumed loads (load id and UTC scrape date).
    """
    base = f"{target.rstrip('/')}/_stream"
    landed, covered_path = f"{base}/loads", f"{base}/covered"
    consumed = source_stream(spark, location, "scrape_loads").select(
        "load_id", scrape_date("inserted_at").alias(DATE))
    drain(consumed, landed, f"{base}/_checkpoints/loads")
    seen = read_if_present(spark, landed)
    if seen is None:
        return spark.createDataFrame([], f"load_id string, {DATE} date")
    covered = read_if_present(spark, covered_path)
    fresh = seen.select("load_id").distinct()
    fresh = (fresh if covered is None else fresh.join(covered, "load_id", "left_anti")).checkpoint()
    if not fresh.isEmpty():
        run_refresh(spark, location, target, ctx)
        fresh.write.mode("append").parquet(covered_path)
    return seen.select("load_id", DATE)


def append_snapshot_dates(spark: SparkSession, location: str, target: str, ctx: RunContext) -> DataFrame:
    """Keep the snapshot table current from advert, page and load rows arriving as streams.

    Each source stream lands in ``<target>/_landing/<source>``, every run's
    arrivals in a folder of their own. A row can be dated once its page and
    load have arrived, in whatever order, so the dates that gained something
    follow from the new arrivals: new loads, new pages with their loads, new
    adverts with theirs. Only these dates are rebuilt. An index tells which
    arrivals hold adverts of a date, or adverts still waiting for one, and no
    others are read. The result equals the batch fact table on the complete
    inputs.
    """
    base = target.rstrip("/")
    landed = {name: _landed(spark, location, base, name) for name in ("adverts", "result_pages", "scrape_loads")}
    done_path, index_path = f"{base}/_done_arrivals", f"{base}/_arrival_dates"
    done = _runs(read_if_present(spark, done_path))
    new = {name: rows.where(~F.col(ARRIVED).isin(done)) for name, rows in landed.items()}
    arrived = set().union(*(_runs(rows) for rows in new.values()))
    table = f"{base}/listing_snapshots"
    if arrived:
        pages, loads = landed["result_pages"], landed["scrape_loads"]
        gained = (_dates(new["adverts"], pages, loads).union(_page_dates(new["result_pages"], loads))
                  .union(new["scrape_loads"].select(scrape_date("inserted_at").alias(DATE)))).dropna().distinct().checkpoint()
        index = read_if_present(spark, index_path)
        holding = set() if index is None else _runs(index.join(gained, DATE, "left_semi").union(index.where(F.col(DATE).isNull())))
        adverts = landed["adverts"].where(F.col(ARRIVED).isin(holding | arrived))
        rest = {name: spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in SOURCE_SCHEMAS if name not in landed}
        sources = Sources(adverts=adverts.drop(ARRIVED), result_pages=pages.drop(ARRIVED), scrape_loads=loads.drop(ARRIVED), **rest)
        upsert_snapshot_dates(spark, sources, table, ctx, gained)
        _dates(adverts, pages, loads, ARRIVED).distinct().write.mode("append").parquet(index_path)
        spark.createDataFrame([(run,) for run in sorted(arrived)], f"{ARRIVED} string").coalesce(1).write.mode("append").parquet(done_path)
    return read_snapshots(spark, table).select("property_code", DATE, "_dlt_id", "dbt_loaded_at_utc", "dbt_job_id")


def _landed(spark: SparkSession, location: str, base: str, name: str) -> DataFrame:
    """All rows of a source that have arrived, each with the run that took it in."""
    sink = f"{base}/_landing/{name}"
    stream = source_stream(spark, location, name).withColumn(ARRIVED, F.lit(f"run-{time.time_ns()}"))
    drain(stream, sink, f"{base}/_checkpoints/{name}", ARRIVED)
    landed = read_if_present(spark, sink)
    return landed if landed is not None else spark.createDataFrame([], stream.schema)


def _runs(rows: DataFrame | None) -> set[str]:
    """The few runs whose arrivals some rows belong to."""
    return set() if rows is None else {r[0] for r in rows.select(ARRIVED).distinct().collect()}


def _page_dates(pages: DataFrame, loads: DataFrame, *others: str) -> DataFrame:
    """The scrape date of each page, NULL while its load or the load's commit time is missing."""
    return (pages.select("_dlt_load_id", *others)
            .join(loads.select("load_id", scrape_date("inserted_at").alias(DATE)), F.col("_dlt_load_id") == F.col("load_id"), "left")
            .select(DATE, *others))


def _dates(adverts: DataFrame, pages: DataFrame, loads: DataFrame, *others: str) -> DataFrame:
    """The scrape date of each advert, NULL while it waits for its page or load."""
    dated = _page_dates(pages.select("_dlt_load_id", F.col("_dlt_id").alias("_page_id")).distinct(), loads, "_page_id")
    return adverts.join(dated, F.col("_dlt_parent_id") == F.col("_page_id"), "left").select(DATE, *others)

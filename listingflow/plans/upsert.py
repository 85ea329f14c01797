"""Merge newly arrived loads into a published snapshot table, rewriting only their dates.

The published table is stored partitioned by scrape date, with a ledger of
the loads it covers beside it. A new load (one missing from the ledger)
marks its scrape date as affected; only those date partitions are rebuilt,
with dynamic partition overwrite, from the current sources filtered to the
affected dates before any join. All other partitions keep their files,
audit columns included. Running the same batch twice finds no new load and
changes nothing.

The state of codes (first and latest sighting of each) is kept beside the
table and brought up to date from the rewritten dates, so that reports that
need it don't read the history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import scrape_date
from listingflow.operators import snapshots as snap
from listingflow.operators import staging as stg
from listingflow.plans.refresh import current_folder, read_published, replace_table
from listingflow.plans.storage import in_model_order, read_if_present
from listingflow.sources.readers import Sources, read_sources

LEDGER = "_covered_loads"
STATE = "_code_state"
DATE = "dlt_scrape_date"


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot table at ``table`` with its columns in the model's order."""
    return in_model_order(spark.read.parquet(table))


def read_code_state(spark: SparkSession, table: str) -> DataFrame:
    """The state of codes that belongs to the snapshot table at ``table``."""
    return read_published(spark, f"{table.rstrip('/')}/{STATE}", "code_state")


def _update_code_state(spark: SparkSession, table: str, ctx: RunContext, changed: DataFrame | None) -> None:
    target, fact = f"{table.rstrip('/')}/{STATE}", spark.read.parquet(table)
    if changed is None or current_folder(spark, target) is None:
        state = snap.code_state(fact)
    else:
        state = snap.updated_code_state(read_code_state(spark, table), fact, changed)
    replace_table(spark, state, target, "code_state", ctx)


def snapshot_for_dates(sources: Sources, ctx: RunContext, dates: DataFrame | None) -> DataFrame:
    """The fact table restricted to ``dates`` (all dates when None); loads are filtered first."""
    loads = stg.stage_loads(sources.scrape_loads, ctx)
    if dates is not None:
        loads = loads.join(dates, DATE, "left_semi")
    return snap.listing_snapshots(stg.stage_listings(sources.adverts, ctx),
                                  stg.stage_pages(sources.result_pages, ctx), loads, ctx)


def dated_loads(sources: Sources) -> DataFrame:
    """(load id, scrape date) of every load with a commit time."""
    return (sources.scrape_loads.where(F.col("inserted_at").isNotNull())
            .select("load_id", scrape_date("inserted_at").alias(DATE)))


def upsert_snapshot_dates(spark: SparkSession, sources: Sources, table: str, ctx: RunContext,
                          changed: DataFrame | None = None) -> DataFrame:
    """Bring the snapshot table at ``table`` up to date with the loads in ``sources``.

    ``changed`` names further dates to rebuild. Returns the dates rewritten
    (one row per date). New loads are added to the ledger after the
    partitions and the state of codes are written, and the ledger is never
    replaced, so a run that stops at any point leaves loads to be covered
    again, not lost.
    """
    ledger_path = f"{table.rstrip('/')}/{LEDGER}"
    covered = read_if_present(spark, ledger_path)
    if covered is None or read_if_present(spark, table) is None:
        loads = dated_loads(sources).checkpoint()
        affected, built, mode = loads.select(DATE).distinct(), snapshot_for_dates(sources, ctx, None), "static"
    else:
        loads = dated_loads(sources).join(covered.select("load_id"), "load_id", "left_anti").checkpoint()
        affected = loads.select(DATE)
        affected = (affected if changed is None else affected.union(changed.select(DATE))).distinct().checkpoint()
        built, mode = snapshot_for_dates(sources, ctx, affected), "dynamic"
    (built.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(DATE).parquet(table))
    if mode == "static" or not affected.isEmpty():
        _update_code_state(spark, table, ctx, None if mode == "static" else affected)
    loads.write.mode("append").parquet(ledger_path)
    return affected


def upsert_from_location(spark: SparkSession, location: str, table: str, ctx: RunContext) -> DataFrame:
    """Upsert from the sources under ``location``; return the published table's key columns."""
    upsert_snapshot_dates(spark, read_sources(spark, location), table, ctx)
    return read_snapshots(spark, table).select("property_code", DATE, "_dlt_id", "dbt_loaded_at_utc", "dbt_job_id")

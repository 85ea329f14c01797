"""Ready-made jobs: each reads the six sources under ``location`` and returns one result.

Every job takes ``(spark, location)`` where ``location`` holds one Parquet
file or folder per source (``adverts.parquet``, ``result_pages.parquet`` and
so on), builds the model graph with a fixed run context, and returns a lazy
DataFrame. Jobs that publish tables (refresh, upsert, streaming) take a
target folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.context import RunContext, default_context
from listingflow.operators import duplicates as dup
from listingflow.operators import reports as rep
from listingflow.operators import snapshots as snap
from listingflow.operators import staging as stg
from listingflow.plans.models import ModelGraph
from listingflow.plans.storage import require_checkpoint_dir
from listingflow.sources.readers import read_sources

AUDIT = ["dbt_loaded_at_utc", "dbt_job_id"]
FACT_KEYS = ["property_code", "dlt_scrape_date", "_dlt_id", *AUDIT]


def graph(spark: SparkSession, location: str, ctx: RunContext | None = None,
          store: str | None = None) -> ModelGraph:
    """The model graph over ``location``, built lazily so that Catalyst prunes every job to
    the columns it needs. With ``store`` (a folder on shared storage) the widely reused
    models are written there once and read back (see ``MATERIALIZED``)."""
    return ModelGraph(read_sources(spark, location), ctx or default_context(), store=store)


# ---------------------------------------------------------------- staging

def stage_listings(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_listings"].select(
        "property_code", "_dlt_parent_id", "_dlt_list_idx", "_dlt_id", *AUDIT)


def stage_result_pages(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_result_pages"]


def stage_scrape_loads(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_scrape_loads"]


def stage_reviewed_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_reviewed_duplicates"]


def stage_additional_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_additional_duplicates"]


def stage_distinct_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["stage_distinct_verdicts"]


def combine_memberships(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["combine_memberships"]


def distinct_pairs(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["distinct_pairs"]


def canonical_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return stg.canonical_verdicts(graph(spark, location)["stage_distinct_verdicts"])


def memberships_distinct(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["memberships_distinct"]


# ---------------------------------------------------------------- snapshots

def listing_snapshots(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location).fact.select(*FACT_KEYS)


def dated_advert_rows(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(spark, location)
    return snap.dated_advert_rows(s.adverts, s.result_pages, s.scrape_loads)


def undated_advert_rows(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(spark, location)
    return snap.undated_advert_rows(s.adverts, s.result_pages, s.scrape_loads)


def latest_snapshot(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return snap.latest_snapshot(g.fact, g.dates).select(*FACT_KEYS)


def snapshot_bounds(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return snap.snapshot_bounds(g.fact, g.dates)


def listings_per_date(spark: SparkSession, location: str) -> DataFrame:
    return snap.listings_per_date(graph(spark, location).fact)


def listing_lifespans(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return snap.listing_lifespans(g.fact, g.dates)


def first_sightings(spark: SparkSession, location: str) -> DataFrame:
    return snap.first_sightings(graph(spark, location).fact)


def last_sightings(spark: SparkSession, location: str) -> DataFrame:
    return snap.last_sightings(graph(spark, location).fact)


def price_changes(spark: SparkSession, location: str) -> DataFrame:
    return snap.price_changes(graph(spark, location).fact)


def load_coverage(spark: SparkSession, location: str) -> DataFrame:
    s = read_sources(spark, location)
    return snap.load_coverage(s.adverts, s.result_pages, s.scrape_loads)


# ---------------------------------------------------------------- duplicates

def duplicate_status(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location).status


def candidate_pairs(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.candidate_pairs(g.fact, dates=g.dates)


def unsettled_pairs(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.unsettled_pairs(g.fact, g.memberships, g["distinct_pairs"], dates=g.dates)


def review_queue(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["review_queue"]


def review_queue_sorted(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.review_queue_sorted(g["review_queue"], g.fact, g.dates)


def never_scraped_members(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.never_scraped_members(g.memberships, g.fact)


def repeated_memberships(spark: SparkSession, location: str) -> DataFrame:
    return dup.repeated_memberships(graph(spark, location).memberships)


def multi_group_codes(spark: SparkSession, location: str) -> DataFrame:
    return dup.multi_group_codes(graph(spark, location).memberships)


def conflicting_verdicts(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.conflicting_verdicts(g["stage_distinct_verdicts"], g.memberships)


def grouped_snapshots(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return dup.grouped_snapshots(g.fact, g.memberships)


# ---------------------------------------------------------------- reports

def unique_listings_daily(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["unique_listings_daily"].select(*FACT_KEYS)


def unique_listings_latest(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["unique_listings_latest"].select(
        "property_code", "dlt_scrape_date", "_dlt_id", "duplicate_group_id", "live_listings",
        "all_time_listings", *AUDIT)


def listings_added(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["listings_added"]


def listings_removed(spark: SparkSession, location: str) -> DataFrame:
    return graph(spark, location)["listings_removed"]


def market_flow(spark: SparkSession, location: str) -> DataFrame:
    """Homes added and removed per date. The state of codes, which three of its inputs need, is computed once."""
    require_checkpoint_dir(spark)
    g = graph(spark, location)
    g.replace("code_state", g["code_state"].checkpoint())
    return g["market_flow"]


def group_live_counts(spark: SparkSession, location: str) -> DataFrame:
    return rep.group_live_counts(graph(spark, location).status)


def group_total_counts(spark: SparkSession, location: str) -> DataFrame:
    return rep.group_total_counts(graph(spark, location).status)


def group_first_seen(spark: SparkSession, location: str) -> DataFrame:
    return rep.group_first_seen(graph(spark, location).status)


def daily_group_representatives(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return rep.daily_group_representatives(g.fact, g.status)


def inventory_size_per_date(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return rep.inventory_size_per_date(g.fact, g["unique_listings_daily"])


def unique_listings_latest_corrected(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return rep.unique_listings_latest_corrected(g.fact, g["memberships_distinct"], g.ctx, g.dates).select(
        "property_code", "dlt_scrape_date", "_dlt_id", "duplicate_group_id", "live_listings",
        "all_time_listings", *AUDIT)


def listings_added_corrected(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return rep.listings_added_corrected(g.fact, g["memberships_distinct"], g.ctx, g.dates)


def listings_removed_corrected(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    return rep.listings_removed_corrected(g.fact, g["memberships_distinct"], g.ctx, g.dates)


def market_flow_corrected(spark: SparkSession, location: str) -> DataFrame:
    g = graph(spark, location)
    added = rep.listings_added_corrected(g.fact, g["memberships_distinct"], g.ctx, g.dates)
    removed = rep.listings_removed_corrected(g.fact, g["memberships_distinct"], g.ctx, g.dates)
    return rep.market_flow(g.fact, added, removed, g.ctx, g.dates)


# ---------------------------------------------------------------- checks, clusters, estimates

def source_profile(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.quality import source_profile as profile
    return profile(read_sources(spark, location))


def documented_invariants(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.quality import documented_invariants as invariants
    g = graph(spark, location)
    return invariants(g.fact, g.status, g["distinct_pairs"])


def merged_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.graph import merged_duplicate_groups as merge
    return merge(graph(spark, location)["memberships_distinct"])


def suggested_duplicate_clusters(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.graph import suggested_duplicate_clusters as clusters
    g = graph(spark, location)
    return clusters(dup.unsettled_pairs(g.fact, g.memberships, g["distinct_pairs"], dates=g.dates))


def approx_distinct_codes_per_agency(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.estimates import approx_distinct_codes_per_agency as estimate
    return estimate(graph(spark, location).fact)


def approx_price_quantiles_latest(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.estimates import approx_price_quantiles_latest as estimate
    return estimate(graph(spark, location)["unique_listings_latest"])


def _trained(g: ModelGraph):
    from listingflow.operators.matcher import train_matcher
    return train_matcher(g.fact, g["memberships_distinct"],
                         stg.canonical_verdicts(g["stage_distinct_verdicts"]))


def duplicate_matcher_training(spark: SparkSession, location: str) -> DataFrame:
    """Train the matcher; return its weights, intercept and held-out metrics as (term, value)."""
    from listingflow.operators.matcher import matcher_summary
    return matcher_summary(spark, _trained(graph(spark, location)))


def duplicate_pair_scores(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.matcher import score_pairs
    g = graph(spark, location)
    pairs = dup.unsettled_pairs(g.fact, g.memberships, g["distinct_pairs"], dates=g.dates)
    return score_pairs(_trained(g), pairs, g.fact)


def duplicate_matcher_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Precision and recall of the matcher by score threshold, on audited pairs kept out of its training."""
    from listingflow.operators.matcher import train_matcher
    from listingflow.operators.matcher_accuracy import audited_keys, matcher_accuracy
    from listingflow.sources.readers import read_source
    g, audited = graph(spark, location), read_source(spark, location, "audited_pairs")
    trained = train_matcher(g.fact, g["memberships_distinct"], stg.canonical_verdicts(g["stage_distinct_verdicts"]),
                            excluded=audited_keys(audited))
    return matcher_accuracy(trained, audited, g.fact, g.ctx.radius_km)


# ---------------------------------------------------------------- homes and prices

def home_market_spells(spark: SparkSession, location: str, max_missed: int = 1) -> DataFrame:
    from listingflow.operators.graph import merged_duplicate_groups as merge
    from listingflow.operators.market import home_market_spells as spells
    g = graph(spark, location)
    return spells(g.fact, merge(g["memberships_distinct"]), g.dates, max_missed)


def asking_price_index(spark: SparkSession, location: str) -> DataFrame:
    from listingflow.operators.market import asking_price_index as index
    return index(graph(spark, location).fact)


def comparable_valuation(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    from listingflow.operators.valuation import comparable_valuation as valuation
    return valuation(graph(spark, location)["unique_listings_latest_corrected"], k)


# ---------------------------------------------------------------- publishing jobs

def scratch_target(spark: SparkSession, name: str) -> str:
    """A fresh folder for published output under the session's shared checkpoint folder."""
    import uuid
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def refresh_all(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    from listingflow.plans.refresh import refresh_all as refresh
    return refresh(spark, location, target or scratch_target(spark, "published"), default_context())


def review_queue_scored(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Publish the review queue with scores and positions as one table, and return what was stored."""
    from listingflow.operators.matcher import score_pairs
    from listingflow.plans import refresh
    g = graph(spark, location)
    displayed = dup.review_queue_sorted(g["review_queue"], g.fact, g.dates).checkpoint()
    pairs = displayed.select("first_duplicate", "second_duplicate").distinct()
    scored = dup.review_queue_scored(displayed, score_pairs(_trained(g), pairs, g.fact))
    return refresh.replace_table(spark, scored, target or scratch_target(spark, "review_queue_scored"), "review_queue_scored", g.ctx)


def run_report(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    from listingflow.plans.refresh import run_report as report
    return report(spark, location, target or scratch_target(spark, "published"), default_context())


def refresh_on_new_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    from listingflow.streaming.jobs import refresh_on_new_load as watch
    return watch(spark, location, target or scratch_target(spark, "published"), default_context())


def append_snapshot_dates(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    from listingflow.streaming.jobs import append_snapshot_dates as append
    return append(spark, location, target or scratch_target(spark, "snapshots"), default_context())


def upsert_snapshot_dates(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    from listingflow.plans.upsert import upsert_from_location
    return upsert_from_location(spark, location, table or scratch_target(spark, "listing_snapshots"),
                                default_context())

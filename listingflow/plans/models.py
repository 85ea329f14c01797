"""The model graph: every staging, curated and reporting model of one run, built lazily.

``ModelGraph`` wires the operators together over one set of sources and one
run context. Each model is a DataFrame built on first use; later models use
the earlier DataFrames, so one action plans the whole chain at once. A
refresh can substitute published tables (``override``) so that later models
read the stored result instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from listingflow.context import RunContext
from listingflow.operators import duplicates as dup
from listingflow.operators import reports as rep
from listingflow.operators import snapshots as snap
from listingflow.operators import staging as stg
from listingflow.sources.readers import Sources

# Published models in dependency order, with the layer each is stored in.
MODEL_LAYERS = {
    "stage_listings": "staging",
    "stage_result_pages": "staging",
    "stage_scrape_loads": "staging",
    "stage_reviewed_duplicates": "staging",
    "stage_additional_duplicates": "staging",
    "stage_distinct_verdicts": "staging",
    "combine_memberships": "intermediate",
    "listing_snapshots": "curated",
    "distinct_pairs": "curated",
    "duplicate_status": "curated",
    "review_queue": "curated",
    "unique_listings_daily": "reporting",
    "unique_listings_latest": "reporting",
    "listings_added": "reporting",
    "listings_removed": "reporting",
    "market_flow": "reporting",
}

# Tables stored beside the models of a refresh, outside its manifest.
SIDE_TABLES = ["undated_advert_rows", "unique_listings_latest_corrected"]

# Inputs of each model, for reporting skipped models when one fails.
MODEL_INPUTS = {
    "stage_listings": [], "stage_result_pages": [], "stage_scrape_loads": [],
    "stage_reviewed_duplicates": [], "stage_additional_duplicates": [],
    "stage_distinct_verdicts": [],
    "combine_memberships": ["stage_additional_duplicates", "stage_reviewed_duplicates"],
    "listing_snapshots": ["stage_listings", "stage_result_pages", "stage_scrape_loads"],
    "distinct_pairs": ["stage_distinct_verdicts"],
    "duplicate_status": ["combine_memberships", "listing_snapshots"],
    "review_queue": ["listing_snapshots", "combine_memberships", "distinct_pairs"],
    "unique_listings_daily": ["listing_snapshots", "duplicate_status"],
    "unique_listings_latest": ["listing_snapshots", "duplicate_status"],
    "listings_added": ["listing_snapshots", "duplicate_status"],
    "listings_removed": ["listing_snapshots", "duplicate_status"],
    "market_flow": ["listing_snapshots", "listings_added", "listings_removed"],
}


# Models that many others read. With a ``store`` folder they are computed once,
# written as Parquet (the fact table partitioned by date) and read back, so a
# job plans each of them once, and reads of the latest date prune partitions.
MATERIALIZED = {
    "listing_snapshots": "dlt_scrape_date",
    "combine_memberships": None,
    "duplicate_status": None,
}


def materialize(df: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


class ModelGraph:
    """Lazily built models over one set of sources and one run context."""

    def __init__(self, sources: Sources, ctx: RunContext,
                 override: dict[str, DataFrame] | None = None, store: str | None = None):
        self.sources = sources
        self.ctx = ctx
        self.store = store
        self._built: dict[str, DataFrame] = dict(override or {})
        self._replaced: set[str] = set(self._built)
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stage_listings": lambda: stg.stage_listings(sources.adverts, ctx),
            "stage_result_pages": lambda: stg.stage_pages(sources.result_pages, ctx),
            "stage_scrape_loads": lambda: stg.stage_loads(sources.scrape_loads, ctx),
            "stage_reviewed_duplicates": lambda: stg.stage_reviewed_duplicates(sources.upload_duplicates, ctx),
            "stage_additional_duplicates": lambda: stg.stage_additional_duplicates(
                sources.additional_duplicates, ctx),
            "stage_distinct_verdicts": lambda: stg.stage_distinct_verdicts(sources.upload_distinct, ctx),
            "combine_memberships": lambda: stg.combine_memberships(
                self["stage_additional_duplicates"], self["stage_reviewed_duplicates"], ctx),
            "listing_snapshots": lambda: snap.listing_snapshots(
                self["stage_listings"], self["stage_result_pages"], self["stage_scrape_loads"], ctx),
            "distinct_pairs": lambda: stg.distinct_pairs(self["stage_distinct_verdicts"], ctx),
            "duplicate_status": lambda: dup.duplicate_status(
                self["combine_memberships"], self["listing_snapshots"], ctx, dates=self.dates, state=self["code_state"]),
            "review_queue": lambda: dup.review_queue(
                self["listing_snapshots"], self["combine_memberships"], self["distinct_pairs"], ctx,
                dates=self.dates),
            "unique_listings_daily": lambda: rep.unique_listings_daily(
                self["listing_snapshots"], self["duplicate_status"], ctx),
            "unique_listings_latest": lambda: rep.unique_listings_latest(
                self["listing_snapshots"], self["duplicate_status"], ctx, dates=self.dates),
            "listings_added": lambda: rep.listings_added(
                self["listing_snapshots"], self["duplicate_status"], ctx, dates=self.dates, state=self["code_state"]),
            "listings_removed": lambda: rep.listings_removed(
                self["listing_snapshots"], self["duplicate_status"], ctx, dates=self.dates, state=self["code_state"]),
            "market_flow": lambda: rep.market_flow(
                self["listing_snapshots"], self["listings_added"], self._removals(), ctx, dates=self.dates),
            # Unpublished helpers shared by several queries.
            "removal_events": lambda: rep.removal_events(
                self["listing_snapshots"], self["duplicate_status"], dates=self.dates, state=self["code_state"]),
            "code_state": lambda: snap.code_state(self["listing_snapshots"]),
            "memberships_distinct": lambda: stg.memberships_distinct(self["combine_memberships"]),
            "undated_advert_rows": lambda: snap.undated_advert_rows(
                sources.adverts, sources.result_pages, sources.scrape_loads),
            "unique_listings_latest_corrected": lambda: rep.unique_listings_latest_corrected(
                self["listing_snapshots"], self["memberships_distinct"], ctx, self.dates),
            "scrape_dates": self._scrape_dates,
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            df = self._builders[name]()
            if self.store and name in MATERIALIZED:
                df = materialize(df, f"{self.store.rstrip('/')}/{name}", MATERIALIZED[name])
            self._built[name] = df
        return self._built[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (typically the published table read back) for ``name`` from now on."""
        self._built[name] = df
        self._replaced.add(name)
        if name == "listing_snapshots":
            self._built.pop("scrape_dates", None)
            self._built.pop("code_state", None)

    def _removals(self) -> DataFrame:
        """The published removals where they are stored, else events that carry their number of rows."""
        return self["listings_removed" if "listings_removed" in self._replaced else "removal_events"]

    def _scrape_dates(self) -> DataFrame:
        """The fact table's dates: from the sources while the fact table is a plan, from its
        date column once a stored table stands in for it (a partition column, so only
        folder names are read)."""
        if "listing_snapshots" in self._replaced:
            return self["listing_snapshots"].select(snap.DATE).distinct()
        return snap.scrape_dates(self["stage_listings"], self["stage_result_pages"],
                                 self["stage_scrape_loads"])

    @property
    def dates(self) -> DataFrame:
        return self["scrape_dates"]

    @property
    def fact(self) -> DataFrame:
        return self["listing_snapshots"]

    @property
    def memberships(self) -> DataFrame:
        return self["combine_memberships"]

    @property
    def status(self) -> DataFrame:
        return self["duplicate_status"]

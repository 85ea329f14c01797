"""The snapshot fact table and the views derived from it.

An advert row is dated through its result page and that page's load: the
scrape date is the UTC calendar date of the load's commit. The fact table
keeps one row per (scrape date, advert code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import AUDIT_NAMES, key_to_string, scrape_date, stamp_audit
from listingflow.schemas import ADVERT_COLUMNS

DATE = "dlt_scrape_date"
CODE = "property_code"
SIGHTING_COLUMNS = [CODE, DATE, "price", "size", "rooms", "bathrooms", "price_by_area"]


def _dated_loads(loads: DataFrame) -> DataFrame:
    """(load id, load status, scrape date) of each load with a commit time."""
    return (loads.where(F.col("inserted_at").isNotNull())
            .select(F.col("load_id"), F.col("status").alias("load_status"),
                    scrape_date("inserted_at").alias(DATE)))


def dated_advert_rows(adverts: DataFrame, pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Every advert row linked to a page and a dated load, before per-date de-duplication.

    A bag: a replayed advert or page row gives repeated output rows. Adverts
    meet pages first and loads last: the load table holds one row per scrape
    run, so the last join stays a small build side whatever the data volume.
    """
    linked = (adverts.select("_dlt_id", key_to_string(CODE).alias(CODE), "_dlt_parent_id")
              .join(pages.select(F.col("_dlt_id").alias("_page_id"), "_dlt_load_id"),
                    F.col("_dlt_parent_id") == F.col("_page_id"), "inner"))
    return (linked.join(_dated_loads(loads), F.col("_dlt_load_id") == F.col("load_id"), "inner")
            .select("_dlt_id", CODE, "_dlt_load_id", "load_status", DATE))


def listing_snapshots(staged_listings: DataFrame, staged_pages: DataFrame, staged_loads: DataFrame,
                      ctx: RunContext) -> DataFrame:
    """One row per (scrape date, advert code): the fact table.

    ``staged_loads`` carries the scrape date already (see ``stage_loads``).
    Undated rows (no page, no load or no commit time) drop out at the inner
    joins. Among a date's rows of one code the smallest advert ``_dlt_id``
    survives; rows sharing a ``_dlt_id`` are copies. All NULL codes of a date
    form one key. The top-1 filter is planned as a window group limit, which
    keeps only one candidate per key on each map task before the shuffle, so
    a hot key (the NULL code) does not grow a task.
    """
    loads = staged_loads.where(F.col(DATE).isNotNull()).select("load_id", DATE)
    # Page copies share their _dlt_id and are identical, so the distinct
    # (page, load) rows are one row per page: a hash aggregate with a
    # map-side combine, no per-group buffers.
    pages = (staged_pages.select(F.col("_dlt_id").alias("_page_id"), "_dlt_load_id")
             .distinct())
    listings = staged_listings.drop(*AUDIT_NAMES)
    if listings.columns != ADVERT_COLUMNS:
        listings = listings.select(*ADVERT_COLUMNS)
    linked = (listings
              .join(pages, F.col("_dlt_parent_id") == F.col("_page_id"), "inner")
              .join(loads, F.col("_dlt_load_id") == F.col("load_id"), "inner")
              .drop("_page_id", "_dlt_load_id", "load_id"))
    first = Window.partitionBy(DATE, CODE).orderBy(F.col("_dlt_id").asc())
    fact = (linked.withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") == 1)
            .drop("_rank"))
    return stamp_audit(fact, ctx)


def undated_advert_rows(adverts: DataFrame, pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Advert rows that get no scrape date, with the first missing link as ``reason``.

    'no_page' when no page row has the advert's parent id; else 'no_load' when
    none of those pages names a known load; else 'no_timestamp' when every such
    load lacks a commit time. Repeated advert rows stay repeated.
    """
    page_links = (pages.select(F.col("_dlt_id").alias("_page_id"), "_dlt_load_id")
                  .join(loads.select("load_id", "inserted_at"),
                        F.col("_dlt_load_id") == F.col("load_id"), "left")
                  .groupBy("_page_id")
                  .agg(F.max(F.col("load_id").isNotNull()).alias("_has_load"),
                       F.max(F.col("inserted_at").isNotNull()).alias("_has_time")))
    reason = (F.when(F.col("_page_id").isNull(), F.lit("no_page"))
              .when(~F.col("_has_load"), F.lit("no_load"))
              .when(~F.col("_has_time"), F.lit("no_timestamp")))
    return (adverts.select("_dlt_id", key_to_string(CODE).alias(CODE), "_dlt_parent_id")
            .join(page_links, F.col("_dlt_parent_id") == F.col("_page_id"), "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("_dlt_id", CODE, "_dlt_parent_id", "reason"))


def scrape_dates(staged_listings: DataFrame, staged_pages: DataFrame,
                 staged_loads: DataFrame) -> DataFrame:
    """The fact table's observed dates, one row each, found without de-duplicating adverts.

    The per-date top-1 of ``listing_snapshots`` keeps at least one row of
    every date, so the fact dates are the dates of the advert rows that link
    to a page and a dated load. Here the adverts contribute only their page
    id, both joins have small build sides (distinct pages, loads), and the
    distinct dates are combined within each task before the shuffle: the
    advert rows themselves are never shuffled. Date bounds taken from this
    table (latest date, baseline) therefore cost a scan, not a sort of the
    whole fact table.
    """
    loads = staged_loads.where(F.col(DATE).isNotNull()).select("load_id", DATE)
    pages = (staged_pages.select(F.col("_dlt_id").alias("_page_id"), "_dlt_load_id")
             .distinct())
    return (staged_listings.select("_dlt_parent_id")
            .join(pages, F.col("_dlt_parent_id") == F.col("_page_id"), "inner")
            .join(loads, F.col("_dlt_load_id") == F.col("load_id"), "inner")
            .select(DATE).distinct())


def _dates_of(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    return dates if dates is not None else fact.select(DATE)


def max_date(fact: DataFrame, dates: DataFrame | None = None) -> Column:
    """The latest scrape date as a scalar subquery (evaluated once, no join).

    ``dates``, when given, is the fact table's date list (``scrape_dates``),
    which answers the bound without recomputing the fact table.
    """
    return _dates_of(fact, dates).agg(F.max(DATE)).scalar()


def min_date(fact: DataFrame, dates: DataFrame | None = None) -> Column:
    """The baseline scrape date as a scalar subquery."""
    return _dates_of(fact, dates).agg(F.min(DATE)).scalar()


def latest_snapshot(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Fact rows on the table-wide latest date: the market as last seen.

    The date condition is pushed through the per-date top-1 and the joins to
    the load table, so only the latest date's rows are de-duplicated.
    """
    return fact.where(F.col(DATE) == max_date(fact, dates))


def snapshot_bounds(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Baseline date, latest date and number of observed dates (one row)."""
    return _dates_of(fact, dates).agg(F.min(DATE).alias("baseline_date"),
                                      F.max(DATE).alias("latest_date"),
                                      F.count_distinct(F.col(DATE)).alias("dates"))


def observed_dates(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    return _dates_of(fact, dates).distinct()


def listings_per_date(fact: DataFrame) -> DataFrame:
    """Adverts on the market per observed date (the NULL-code row included)."""
    return fact.groupBy(DATE).agg(F.count(F.lit(1)).alias("adverts"))


def code_lifespans(fact: DataFrame) -> DataFrame:
    """First and last scrape date and number of dates seen, per code (NULL codes form one row)."""
    return fact.groupBy(CODE).agg(F.min(DATE).alias("first_scrape_date"),
                                  F.max(DATE).alias("latest_scrape_date"),
                                  F.count(F.lit(1)).alias("dates_seen"))


def date_index(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Observed dates numbered 0, 1, ... in order.

    There is one row per scrape date, so the unpartitioned window sorts a
    small table (one row per day of history).
    """
    return observed_dates(fact, dates).withColumn(
        "_idx", F.row_number().over(Window.orderBy(DATE)) - 1)


def listing_lifespans(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per code: first and last dates, dates seen, and observed dates skipped in between.

    The number of observed dates within the bounds is the difference of the
    two dates' positions in the ordered date list, so no per-date expansion
    is needed.
    """
    idx = date_index(fact, dates)
    first_idx = idx.select(F.col(DATE).alias("first_scrape_date"), F.col("_idx").alias("_i0"))
    last_idx = idx.select(F.col(DATE).alias("latest_scrape_date"), F.col("_idx").alias("_i1"))
    spans = code_lifespans(fact)
    return (spans.join(first_idx, "first_scrape_date", "left")
            .join(last_idx, "latest_scrape_date", "left")
            .select(CODE, "first_scrape_date", "latest_scrape_date", "dates_seen",
                    (F.col("_i1") - F.col("_i0") + 1 - F.col("dates_seen")).cast("long")
                    .alias("dates_missed")))


_ATTRIBUTES = [c for c in SIGHTING_COLUMNS if c not in (CODE, DATE)]
_BOUNDS = {"first": (F.min, F.min_by), "latest": (F.max, F.max_by)}


def code_state(fact: DataFrame) -> DataFrame:
    """One row per non-NULL code: its first and latest scrape dates and its attributes on both.

    A hash aggregate that combines within each task, so the fact rows are
    neither sorted nor shuffled. Additions, removals and the membership status
    all follow from it.
    """
    return fact.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        *(bound(DATE).alias(f"{side}_scrape_date") for side, (bound, _) in _BOUNDS.items()),
        *(pick(c, DATE).alias(f"{side}_{c}") for side, (_, pick) in _BOUNDS.items() for c in _ATTRIBUTES))


def boundary_sightings(state: DataFrame, side: str) -> DataFrame:
    """Each code's sighting on its 'first' or 'latest' date, from its state."""
    return state.select(CODE, F.col(f"{side}_scrape_date").alias(DATE), *(F.col(f"{side}_{c}").alias(c) for c in _ATTRIBUTES))


def updated_code_state(state: DataFrame, fact: DataFrame, changed: DataFrame) -> DataFrame:
    """The state after some dates of the fact table were rewritten or added.

    The changed dates' own state is merged in. Only codes whose first or
    latest date was itself rewritten are looked up in the whole history; new
    dates at the end of it touch none.
    """
    changed = changed.select(DATE).distinct()
    bounds = state.select(CODE, F.explode(F.array("first_scrape_date", "latest_scrape_date")).alias(DATE))
    stale = bounds.join(changed, DATE, "left_semi").select(CODE).distinct().checkpoint()
    recent = fact.join(F.broadcast(changed), DATE, "left_semi")
    if not stale.isEmpty():
        state, recent = state.join(stale, CODE, "left_anti"), recent.join(stale, CODE, "left_anti")
    rows = state.unionByName(code_state(recent))
    merged = rows.groupBy(CODE).agg(
        *(bound(f"{side}_scrape_date").alias(f"{side}_scrape_date") for side, (bound, _) in _BOUNDS.items()),
        *(pick(f"{side}_{c}", f"{side}_scrape_date").alias(f"{side}_{c}") for side, (_, pick) in _BOUNDS.items() for c in _ATTRIBUTES))
    return merged if stale.isEmpty() else merged.unionByName(code_state(fact.join(stale, CODE, "left_semi")))


def _boundary_rows(fact: DataFrame, ascending: bool) -> DataFrame:
    order = F.col(DATE).asc() if ascending else F.col(DATE).desc()
    w = Window.partitionBy(CODE).orderBy(order)
    return (fact.where(F.col(CODE).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def first_sighting_rows(fact: DataFrame) -> DataFrame:
    """Full fact row of each non-NULL code on its first date."""
    return _boundary_rows(fact, ascending=True)


def last_sighting_rows(fact: DataFrame) -> DataFrame:
    """Full fact row of each non-NULL code on its last date."""
    return _boundary_rows(fact, ascending=False)


def first_sightings(fact: DataFrame) -> DataFrame:
    return first_sighting_rows(fact).select(*SIGHTING_COLUMNS)


def last_sightings(fact: DataFrame) -> DataFrame:
    return last_sighting_rows(fact).select(*SIGHTING_COLUMNS)


def price_changes(fact: DataFrame) -> DataFrame:
    """Each change of an advert's asking price between consecutive priced sightings.

    Sightings without a price are skipped, so a price that goes 100, NULL, 90
    shows one change, 100 to 90. One row per non-NULL code and date whose
    price differs from the code's previous priced sighting: the previous
    date and price, the new price, the change and the change as a percentage
    of the previous price (NULL when that was 0). The window is partitioned
    by code, and a code holds at most one fact row per observed date, so no
    partition grows with the data volume.
    """
    w = Window.partitionBy(CODE).orderBy(DATE)
    priced = (fact.where(F.col(CODE).isNotNull() & F.col("price").isNotNull())
              .select(CODE, DATE, "price")
              .withColumn("previous_date", F.lag(DATE).over(w))
              .withColumn("previous_price", F.lag("price").over(w)))
    change = F.col("price") - F.col("previous_price")
    return (priced.where(F.col("previous_price").isNotNull()
                         & (F.col("price") != F.col("previous_price")))
            .select(CODE, DATE, "previous_date", "previous_price", "price",
                    change.alias("price_change"),
                    F.when(F.col("previous_price") != 0,
                           change / F.col("previous_price") * 100).alias("price_change_pct")))


def load_coverage(adverts: DataFrame, pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load id known to the load table or named by a page: status, date, pages and advert rows.

    Adverts are counted per page id first (a map-side combined aggregate), so
    the advert table is never joined row by row.
    """
    per_page = adverts.groupBy(F.col("_dlt_parent_id").alias("_page_id")).agg(
        F.count(F.lit(1)).alias("_adverts"))
    per_load = (pages.select("_dlt_id", "_dlt_load_id")
                .join(per_page, F.col("_dlt_id") == F.col("_page_id"), "left")
                .groupBy(F.col("_dlt_load_id").alias("load_id"))
                .agg(F.count(F.lit(1)).alias("pages"),
                     F.coalesce(F.sum("_adverts"), F.lit(0)).cast("long").alias("advert_rows")))
    known = loads.select("load_id", "status", scrape_date("inserted_at").alias(DATE),
                         F.lit(True).alias("in_load_table"))
    return (known.join(per_load, "load_id", "full")
            .select("load_id",
                    F.coalesce(F.col("in_load_table"), F.lit(False)).alias("in_load_table"),
                    "status", DATE,
                    F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
                    F.coalesce(F.col("advert_rows"), F.lit(0)).cast("long").alias("advert_rows")))

"""Reporting models: de-duplicated inventory, additions, removals and market flow.

The default functions reproduce the published report definitions exactly,
including their surprising row counts: memberships are not de-duplicated,
the latest inventory keeps each group's all-time largest code, and removals
compare with a group's *first* date. The ``*_corrected`` functions give the
intended meaning: one row per home.

Wherever a definition needs "the rows of a group", the plan uses per-group
aggregates (which combine on the map side) joined back by key, so neither a
large group nor the set of ungrouped adverts becomes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import lookup_link, stamp_audit
from listingflow.operators.snapshots import (
    CODE, DATE, SIGHTING_COLUMNS, boundary_sightings, code_state, first_sighting_rows, last_sighting_rows,
    latest_snapshot, max_date, min_date, observed_dates)

GROUP = "duplicate_group_id"
SCODE = "duplicate_property_code"


def _repeat(df: DataFrame, times) -> DataFrame:
    """Each row ``times`` times (0 drops it); rows are never gathered per group."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).drop("_rep")


# ---------------------------------------------------------------- daily inventory

def unique_listings_daily(fact: DataFrame, status: DataFrame, ctx: RunContext) -> DataFrame:
    """Per date: every ungrouped advert, plus the smallest present code of each group.

    Joining the fact table to memberships by code leaves, per fact row, one
    row per NULL-group membership (or one row when the code has none): that
    multiplicity is computed per code and applied with a row repeat. Grouped
    rows keep, per (group, date), only the smallest present code.
    """
    per_code = status.where(F.col(SCODE).isNotNull()).groupBy(F.col(SCODE).alias("_c")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(GROUP).isNull()).alias("_null_groups"))
    ungrouped = (fact.join(per_code, fact[CODE] == per_code["_c"], "left")
                 .withColumn("_times", F.when(F.col("_rows").isNull(), F.lit(1))
                             .otherwise(F.col("_null_groups"))))
    ungrouped = _repeat(ungrouped, F.col("_times")).drop("_c", "_rows", "_null_groups", "_times")

    members = (status.where(F.col(SCODE).isNotNull() & F.col(GROUP).isNotNull())
               .select(F.col(SCODE).alias(CODE), GROUP).distinct())
    reps = (fact.select(CODE, DATE).join(members, CODE)
            .groupBy(GROUP, DATE).agg(F.min(CODE).alias(CODE)))
    grouped = fact.join(reps.select(CODE, DATE), [CODE, DATE], "inner")
    cols = fact.columns
    return stamp_audit(ungrouped.select(*cols).unionByName(grouped.select(*cols)), ctx)


def daily_group_representatives(fact: DataFrame, status: DataFrame) -> DataFrame:
    """Per (group, date): the smallest member code present and how many members were present."""
    members = (status.where(F.col(SCODE).isNotNull() & F.col(GROUP).isNotNull())
               .select(F.col(SCODE).alias(CODE), GROUP).distinct())
    return (fact.where(F.col(CODE).isNotNull()).select(CODE, DATE).join(members, CODE)
            .groupBy(GROUP, DATE)
            .agg(F.min(CODE).alias("representative_code"),
                 F.count(F.lit(1)).alias("present_members")))


# ---------------------------------------------------------------- group statistics

def group_stats(status: DataFrame) -> DataFrame:
    """One pass over memberships per group (NULL groups form one row):
    largest code (A), rows (T), largest live code (V), live rows (N), earliest first date."""
    live = F.col("advert_live")
    return status.groupBy(GROUP).agg(
        F.max(SCODE).alias("_max_code"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(live, F.col(SCODE))).alias("_max_live_code"),
        F.count_if(live).alias("_live_rows"),
        F.min("first_scrape_date").alias("_first_date"))


def group_live_counts(status: DataFrame) -> DataFrame:
    return (group_stats(status).where(F.col("_live_rows") > 0)
            .select(GROUP, F.col("_max_live_code").alias(SCODE),
                    F.col("_live_rows").alias("live_listings")))


def group_total_counts(status: DataFrame) -> DataFrame:
    return group_stats(status).select(GROUP, F.col("_max_code").alias(SCODE),
                                      F.col("_rows").alias("all_time_listings"))


def group_first_seen(status: DataFrame) -> DataFrame:
    return (group_stats(status).where(F.col(GROUP).isNotNull())
            .select(GROUP, F.col("_first_date").alias("first_scrape_date"),
                    F.col("_rows").alias("total_duplicate_adverts")))


# ---------------------------------------------------------------- latest inventory

def unique_listings_latest(fact: DataFrame, status: DataFrame, ctx: RunContext,
                           dates: DataFrame | None = None) -> DataFrame:
    """Latest-date inventory keeping each group's all-time largest code, with counts.

    Follows the published definition: the representative is the largest code
    over all members, live or not, and every other member code is removed,
    so a group whose largest code is not live disappears. Counts attach by
    representative code, so a code leading two groups yields one row per
    (live group, group with that largest code). A group of only NULL codes
    switches the removal off (NOT IN over a list holding NULL).
    """
    stats = group_stats(status)
    entries = (stats.where(F.col("_live_rows") > 0)
               .select(F.col("_max_live_code").alias("_e_code"), F.col(GROUP).alias("_e_group"),
                       F.col("_live_rows").alias("_e_live"))
               .join(stats.select(F.col("_max_code").alias("_e_code"),
                                  F.col("_rows").alias("_e_total")), "_e_code", "left"))
    leaders = stats.where(F.col("_max_code").isNotNull()).select(
        F.col("_max_code").alias("_leader")).distinct()
    # NOT IN over the leaders: when some group has only NULL codes nothing is removed.
    removal_on = ~stats.agg(F.max(F.col("_max_code").isNull())).scalar()
    removed = (status.where(F.col(SCODE).isNotNull()).select(F.col(SCODE).alias("_r")).distinct()
               .join(leaders, F.col("_r") == F.col("_leader"), "left_anti")
               .where(removal_on))
    latest = latest_snapshot(fact, dates)
    kept = latest.join(removed, latest[CODE] == removed["_r"], "left_anti")
    # A NULL code passes NOT IN only when the removal list is empty.
    nothing_removed = removed.agg(F.count(F.lit(1)) == 0).scalar()
    kept = kept.where(F.col(CODE).isNotNull() | nothing_removed)
    out = (kept.join(entries, kept[CODE] == entries["_e_code"], "left")
           .withColumn(GROUP, F.coalesce(F.col("_e_group"), F.lit("-")))
           .withColumn("live_listings", F.coalesce(F.col("_e_live"), F.lit(1)).cast("long"))
           .withColumn("all_time_listings", F.coalesce(F.col("_e_total"), F.lit(1)).cast("long")))
    cols = [c for c in fact.columns if c not in ("dbt_loaded_at_utc", "dbt_job_id")]
    return stamp_audit(out.select(*cols, GROUP, "live_listings", "all_time_listings"), ctx)


# ---------------------------------------------------------------- additions and removals

EVENT_COLUMNS = SIGHTING_COLUMNS


def _events_with_groups(events: DataFrame, status: DataFrame) -> DataFrame:
    s = status.select(F.col(SCODE).alias("_s_code"), GROUP)
    return events.join(s, events[CODE] == s["_s_code"], "left").drop("_s_code")


def _whole_group_events(events: DataFrame, status: DataFrame) -> DataFrame:
    """Ungrouped events, and those on their group's first date where every membership row has one.

    ``_k`` is the group's number of joined events, NULL for ungrouped ones.
    Most adverts have no group, so these rows skip the joins by group, in
    which they would all share one key.
    """
    joined = _events_with_groups(events, status)
    grouped = joined.where(F.col(GROUP).isNotNull())
    k = grouped.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_k"))
    whole = (group_stats(status.where(F.col(GROUP).isNotNull())).select(GROUP, "_rows", "_first_date")
             .join(k, GROUP).where(F.col("_rows") == F.col("_k")).drop("_rows"))
    kept = grouped.join(whole, GROUP).where(F.col(DATE) == F.col("_first_date")).drop("_first_date")
    alone = joined.where(F.col(GROUP).isNull()).withColumn("_k", F.lit(None).cast("long"))
    return alone.unionByName(kept)


def listings_added(fact: DataFrame, status: DataFrame, ctx: RunContext,
                   dates: DataFrame | None = None, state: DataFrame | None = None) -> DataFrame:
    """Adverts first seen after the baseline, with the whole-group rule and a lookup link.

    A grouped addition is reported only when every membership row of its
    group is an addition and this advert's first date is the group's first
    date; tied members each get a row. ``duplicate_adverts_added_count`` is
    the group's number of joined addition rows (0 for ungrouped adverts).
    ``state`` is the state of all codes where it is stored.
    """
    firsts = boundary_sightings(code_state(fact) if state is None else state, "first")
    adds = firsts.where(F.col(DATE) != min_date(fact, dates)).select(*EVENT_COLUMNS)
    out = _whole_group_events(adds, status).withColumn(
        "duplicate_adverts_added_count", F.coalesce(F.col("_k"), F.lit(0)).cast("long"))
    out = stamp_audit(out.select(*EVENT_COLUMNS, GROUP, "duplicate_adverts_added_count"), ctx)
    return out.select(*EVENT_COLUMNS, "dbt_loaded_at_utc", "dbt_job_id", GROUP,
                      "duplicate_adverts_added_count",
                      lookup_link(CODE, ctx.url_prefix).alias("lookup_link")).distinct()


def removal_events(fact: DataFrame, status: DataFrame, dates: DataFrame | None = None,
                   state: DataFrame | None = None) -> DataFrame:
    """Adverts last seen before the latest date, with the published whole-group rule.

    As published, a grouped removal needs every membership row of the group
    to be a removal and this advert's last date to equal the group's *first*
    date, and counts ``_times``: once per joined row of its group.
    """
    lasts = boundary_sightings(code_state(fact) if state is None else state, "latest")
    rems = lasts.where(F.col(DATE) != max_date(fact, dates)).select(*EVENT_COLUMNS)
    return _whole_group_events(rems, status).select(
        *EVENT_COLUMNS, GROUP, F.coalesce(F.col("_k"), F.lit(1)).alias("_times"))


def listings_removed(fact: DataFrame, status: DataFrame, ctx: RunContext,
                     dates: DataFrame | None = None, state: DataFrame | None = None) -> DataFrame:
    """The removals, each repeated as often as it counts (see ``removal_events``)."""
    rows = _repeat(removal_events(fact, status, dates, state), F.col("_times"))
    return stamp_audit(rows.select(*EVENT_COLUMNS, GROUP), ctx).select(
        *EVENT_COLUMNS, "dbt_loaded_at_utc", "dbt_job_id", GROUP)


def market_flow(fact: DataFrame, added: DataFrame, removed: DataFrame, ctx: RunContext,
                dates: DataFrame | None = None) -> DataFrame:
    """Rows added and removed per observed date, zero-filled, newest date first.

    ``removed`` holds the reported rows, or the events with how often each counts.
    """
    a = added.groupBy(DATE).agg(F.count(F.lit(1)).alias("properties_added"))
    rows = F.sum("_times") if "_times" in removed.columns else F.count(F.lit(1))
    r = removed.groupBy(DATE).agg(rows.alias("properties_removed"))
    flow = (observed_dates(fact, dates).join(a, DATE, "left").join(r, DATE, "left")
            .select(DATE,
                    F.coalesce(F.col("properties_added"), F.lit(0)).cast("long").alias("properties_added"),
                    F.coalesce(F.col("properties_removed"), F.lit(0)).cast("long").alias("properties_removed")))
    return stamp_audit(flow, ctx).orderBy(F.col(DATE).desc())


def inventory_size_per_date(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Adverts versus de-duplicated homes per observed date."""
    a = fact.groupBy(DATE).agg(F.count(F.lit(1)).alias("adverts"))
    u = daily.groupBy(DATE).agg(F.count(F.lit(1)).alias("unique_homes"))
    return a.join(u, DATE, "left").select(
        DATE, "adverts", F.coalesce(F.col("unique_homes"), F.lit(0)).cast("long").alias("unique_homes"))


# ---------------------------------------------------------------- corrected reports

def _member_spans(fact: DataFrame, distinct_members: DataFrame) -> DataFrame:
    """Distinct memberships with each member's first and last date (NULL when never scraped)."""
    spans = (fact.where(F.col(CODE).isNotNull()).groupBy(CODE)
             .agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last")))
    return distinct_members.join(spans, CODE, "left")


def unique_listings_latest_corrected(fact: DataFrame, distinct_members: DataFrame,
                                     ctx: RunContext, dates: DataFrame | None = None) -> DataFrame:
    """Ungrouped latest adverts, plus each live group's largest live code; counts joined by group."""
    latest = latest_snapshot(fact, dates)
    last = max_date(fact, dates)
    grouped_codes = distinct_members.select(F.col(CODE).alias("_g_code")).distinct()
    ungrouped = (latest.join(grouped_codes, latest[CODE] == grouped_codes["_g_code"], "left_anti")
                 .withColumn(GROUP, F.lit("-"))
                 .withColumn("live_listings", F.lit(1).cast("long"))
                 .withColumn("all_time_listings", F.lit(1).cast("long")))
    spans = _member_spans(fact, distinct_members).withColumn("_live", F.col("_last") == last)
    per_group = (spans.groupBy(GROUP)
                 .agg(F.max(F.when(F.col("_live"), F.col(CODE))).alias(CODE),
                      F.count_if(F.col("_live")).alias("live_listings"),
                      F.count(F.lit(1)).alias("all_time_listings"))
                 .where(F.col("live_listings") > 0))
    grouped = latest.join(per_group, CODE, "inner")
    cols = [c for c in fact.columns if c not in ("dbt_loaded_at_utc", "dbt_job_id")]
    out_cols = [*cols, GROUP, "live_listings", "all_time_listings"]
    return stamp_audit(ungrouped.select(*out_cols).unionByName(grouped.select(*out_cols)), ctx)


def listings_added_corrected(fact: DataFrame, distinct_members: DataFrame, ctx: RunContext,
                             dates: DataFrame | None = None) -> DataFrame:
    """One row per new ungrouped advert and one per group, on the group's first date unless baseline."""
    base = min_date(fact, dates)
    grouped_codes = distinct_members.select(F.col(CODE).alias("_g_code")).distinct()
    firsts = first_sighting_rows(fact).select(*EVENT_COLUMNS)
    ungrouped = (firsts.join(grouped_codes, firsts[CODE] == grouped_codes["_g_code"], "left_anti")
                 .where(F.col(DATE) != base)
                 .withColumn(GROUP, F.lit(None).cast("string")))
    spans = _member_spans(fact, distinct_members).where(F.col("_first").isNotNull())
    g_first = spans.groupBy(GROUP).agg(F.min("_first").alias("_g_first"))
    pick = (spans.join(g_first, GROUP).where(F.col("_first") == F.col("_g_first"))
            .groupBy(GROUP, "_g_first").agg(F.min(CODE).alias(CODE))
            .where(F.col("_g_first") != base)
            .select(GROUP, CODE, F.col("_g_first").alias(DATE)))
    grouped = fact.select(*EVENT_COLUMNS).join(pick, [CODE, DATE], "inner")
    cols = [*EVENT_COLUMNS, GROUP]
    out = stamp_audit(ungrouped.select(*cols).unionByName(grouped.select(*cols)), ctx)
    return out.select(*EVENT_COLUMNS, "dbt_loaded_at_utc", "dbt_job_id", GROUP,
                      lookup_link(CODE, ctx.url_prefix).alias("lookup_link"))


def listings_removed_corrected(fact: DataFrame, distinct_members: DataFrame, ctx: RunContext,
                               dates: DataFrame | None = None) -> DataFrame:
    """One row per gone ungrouped advert and one per group with no live member, on its last date."""
    last = max_date(fact, dates)
    grouped_codes = distinct_members.select(F.col(CODE).alias("_g_code")).distinct()
    lasts = last_sighting_rows(fact).select(*EVENT_COLUMNS)
    ungrouped = (lasts.join(grouped_codes, lasts[CODE] == grouped_codes["_g_code"], "left_anti")
                 .where(F.col(DATE) != last)
                 .withColumn(GROUP, F.lit(None).cast("string")))
    spans = _member_spans(fact, distinct_members).where(F.col("_last").isNotNull())
    g_last = spans.groupBy(GROUP).agg(F.max("_last").alias("_g_last"))
    pick = (spans.join(g_last, GROUP).where(F.col("_last") == F.col("_g_last"))
            .groupBy(GROUP, "_g_last").agg(F.min(CODE).alias(CODE))
            .where(F.col("_g_last") != last)
            .select(GROUP, CODE, F.col("_g_last").alias(DATE)))
    grouped = fact.select(*EVENT_COLUMNS).join(pick, [CODE, DATE], "inner")
    cols = [*EVENT_COLUMNS, GROUP]
    return stamp_audit(ungrouped.select(*cols).unionByName(grouped.select(*cols)), ctx).select(
        *EVENT_COLUMNS, "dbt_loaded_at_utc", "dbt_job_id", GROUP)

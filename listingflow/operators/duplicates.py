"""Duplicate memberships, their status, and the review queue of suspected duplicates.

A membership is a (code, group) row from one of the two feeds. Groups come
from outside (reviewers and an automatic finder); they are not closed
transitively here (see ``operators.graph`` for that).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import (
    EARTH_RADIUS_KM, default_if_null, haversine_km, latitude_band_deg, stamp_audit)
from listingflow.operators.snapshots import CODE, DATE, code_lifespans, latest_snapshot, max_date

GROUP = "duplicate_group_id"
AGENCY = "contact_info__microsite_short_name"


def duplicate_status(memberships: DataFrame, fact: DataFrame, ctx: RunContext,
                     dates: DataFrame | None = None, state: DataFrame | None = None) -> DataFrame:
    """Each membership row with its advert's live flag and first and last scrape dates.

    Live means present on the table-wide latest date, which is the same as
    ``latest_scrape_date = max(date)``, so one per-code aggregate of the fact
    table, or the stored ``state`` of codes, answers all three columns. Members never scraped are kept, not live,
    with NULL dates.
    """
    known = state if state is not None else code_lifespans(fact.where(F.col(CODE).isNotNull()))
    spans = (known
             .select(F.col(CODE).alias("_code"), "first_scrape_date", "latest_scrape_date"))
    latest = max_date(fact, dates)
    joined = memberships.join(spans, memberships[CODE] == spans["_code"], "left")
    return stamp_audit(joined.select(
        "ID",
        F.col(CODE).alias("duplicate_property_code"),
        GROUP,
        F.coalesce(F.col("latest_scrape_date") == latest, F.lit(False)).alias("advert_live"),
        "first_scrape_date", "latest_scrape_date"), ctx)


def membership_keys(memberships: DataFrame) -> DataFrame:
    """Distinct (code, group) with both keys present."""
    return (memberships.where(F.col(CODE).isNotNull() & F.col(GROUP).isNotNull())
            .select(CODE, GROUP).distinct())


# ---------------------------------------------------------------- candidate pairs

def _lon_cells(lat_band_deg: float, radius_km: float) -> tuple:
    """Longitude cell width (degrees) and cell count for latitude band ``b``.

    Both adverts of a matching pair lie in bands b-1..b+1, so their cosines
    of latitude are at least c = cos(max |latitude| over that span). The
    haversine formula then bounds the longitude gap of any pair closer than
    ``radius_km``: sin(dlon/2) <= sin(r / 2R) / c. Cells at least that wide
    make neighbouring cells sufficient. Near the poles (c tiny) there is one
    cell per band. The count is a whole number, so the wrap-around cell at
    the antimeridian is also wide enough.
    """
    s = math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    band = F.col("_band")
    top = F.greatest(F.abs((band - 1) * lat_band_deg), F.abs((band + 2) * lat_band_deg))
    c = F.cos(F.radians(F.least(top, F.lit(90.0))))
    ratio = F.lit(s) / c
    width = F.when(ratio >= 0.5, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)))
    count = F.greatest(F.floor(F.lit(360.0) / width), F.lit(1)).cast("long")
    return count


def _cell(lon, count):
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / count)).cast("long"), count)


def candidate_pairs(fact: DataFrame, radius_km: float = 1.0, dates: DataFrame | None = None, tile: int = 2000) -> DataFrame:
    """Latest-date pairs matching the duplicate rule, each unordered pair once.

    Rule: equal non-NULL price, different agency (NULL read as '-'), and
    great-circle distance under ``radius_km``; the first code is the smaller
    in binary text order. Size, rooms and description play no part.

    Plan: instead of all pairs sharing a price, the join key is (price,
    latitude band, longitude cell). Bands are ``radius_km`` tall, so a
    matching pair is at most one band apart; cells are wide enough (see
    ``_lon_cells``) that it is at most one cell apart. One side is copied
    to the 3 x 3 neighbourhood, the other is not, so each pair meets exactly
    once; the exact distance is then applied. A popular price is therefore
    split by location, and at one place into tiles of ``tile`` adverts, so no
    task compares a whole crowd with itself.
    """
    band_deg = latitude_band_deg(radius_km)
    latest = (latest_snapshot(fact, dates)
              .where(F.col(CODE).isNotNull() & F.col("price").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(CODE, "price", "latitude", "longitude",
                      default_if_null(AGENCY, "-").alias("_agency"))
              .withColumn("_band", F.floor(F.col("latitude") / F.lit(band_deg)).cast("long")))
    home = (latest.withColumn("_cells", _lon_cells(band_deg, radius_km))
            .withColumn("_cell", _cell(F.col("longitude"), F.col("_cells"))))
    # The copied side: each advert offered to its own and the neighbouring bands and cells.
    near = (latest.withColumn("_own_band", F.col("_band"))
            .withColumn("_band", F.explode(F.array(F.col("_own_band") - 1, F.col("_own_band"),
                                                   F.col("_own_band") + 1)))
            .withColumn("_cells", _lon_cells(band_deg, radius_km))
            .withColumn("_own_cell", _cell(F.col("longitude"), F.col("_cells")))
            .withColumn("_cell", F.explode(F.array_distinct(F.array(
                F.pmod(F.col("_own_cell") - 1, F.col("_cells")), F.col("_own_cell"),
                F.pmod(F.col("_own_cell") + 1, F.col("_cells")))))))
    a = home.select(F.col(CODE).alias("first_duplicate"), "price", "_band", "_cell",
                    F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"),
                    F.col("_agency").alias("first_agency"))
    b = near.select(F.col(CODE).alias("second_duplicate"), "price", "_band", "_cell",
                    F.col("latitude").alias("_lat2"), F.col("longitude").alias("_lon2"),
                    F.col("_agency").alias("second_agency"))
    keys = ["price", "_band", "_cell"]
    a, b = _dealt_out(a, b, keys, tile)
    pairs = (a.join(b, [*keys, "_tile"], "inner")
             .where(F.col("first_duplicate") < F.col("second_duplicate"))
             .where(F.col("first_agency") != F.col("second_agency"))
             .withColumn("distance_km", haversine_km("_lat1", "_lon1", "_lat2", "_lon2"))
             .where(F.col("distance_km") < F.lit(radius_km)))
    return pairs.select("first_duplicate", "second_duplicate", "price", "first_agency",
                        "second_agency", "distance_km")


def _dealt_out(a: DataFrame, b: DataFrame, keys: list[str], tile: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with ``_tile``, which splits the rows of ``a`` that share a crowded key.

    Up to ``tile`` rows stay together. Beyond that, each part of ``a`` meets a
    copy of the key's rows of ``b``, so no task compares more than a part with
    them. Only crowded keys are listed, so the list is short beside the rows.
    """
    crowded = (a.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > tile)
               .select(*keys, F.ceil(F.col("_rows") / tile).cast("int").alias("_tiles")))
    tiles = F.coalesce("_tiles", F.lit(1))
    dealt = a.join(crowded, keys, "left").withColumn("_tile", F.pmod(F.xxhash64("first_duplicate"), tiles).cast("int"))
    copied = b.join(crowded, keys, "left").withColumn("_tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return dealt.drop("_tiles"), copied.drop("_tiles")


def _canonical_pair_keys(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("_k1"), F.greatest(a, b).alias("_k2"))


def with_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pairs with the distinct groups of both codes, ``_first_groups`` and ``_second_groups``.

    A list holds NULL for membership rows without a group, and is NULL for a
    code without rows. A code is in few groups, so the lists stay short.
    """
    none = F.when(F.max(F.col(GROUP).isNull()), F.array(F.lit(None).cast("string")))
    groups = memberships.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        F.concat(F.collect_set(GROUP), F.coalesce(none, F.array().cast("array<string>"))).alias("_groups"))
    for side in ("first", "second"):
        own = groups.select(F.col(CODE).alias(f"{side}_duplicate"), F.col("_groups").alias(f"_{side}_groups"))
        pairs = pairs.join(own, f"{side}_duplicate", "left")
    return pairs


def settle_pairs(pairs: DataFrame, verdicts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Drop pairs a verdict covers (either orientation) or whose codes share a group.

    Verdicts are a hash anti join on canonical keys. The groups that were
    compared stay with the pairs (see ``with_groups``).
    """
    from listingflow.operators.staging import canonical_verdicts

    settled_by_verdict = canonical_verdicts(verdicts).select(
        F.col("first_code").alias("_k1"), F.col("second_code").alias("_k2"))
    keyed = pairs.withColumn("_k1", F.least("first_duplicate", "second_duplicate")) \
                 .withColumn("_k2", F.greatest("first_duplicate", "second_duplicate"))
    open_pairs = keyed.join(settled_by_verdict, ["_k1", "_k2"], "left_anti").drop("_k1", "_k2")
    # NULL where the lists have no common group but one holds NULL, or where a code has no rows.
    shared = F.coalesce(F.arrays_overlap("_first_groups", "_second_groups"), F.lit(False))
    return with_groups(open_pairs, memberships).where(~shared)


def unsettled_pairs(fact: DataFrame, memberships: DataFrame, verdicts: DataFrame,
                    radius_km: float = 1.0, dates: DataFrame | None = None) -> DataFrame:
    """Candidate pairs that no verdict and no shared group has settled."""
    cands = candidate_pairs(fact, radius_km, dates).select("first_duplicate", "second_duplicate")
    return settle_pairs(cands, verdicts, memberships).select("first_duplicate", "second_duplicate")


def thin_review_pairs(rows: DataFrame) -> DataFrame:
    """Keep a row that is first (by codes, then groups, NULLs first) within its first group,
    or first within its second group, or has no group on either side.

    NULL is one partition on each side. Instead of two windows (which would
    put every ungrouped row in one task) each "first" is the least row of a
    key: an aggregate that combines on the map side. A row has one key per
    side, and one of its own if it has no group.
    """
    first, second = F.col("first_duplicate_group_id"), F.col("second_duplicate_group_id")
    pair = F.struct("first_duplicate", "second_duplicate")
    key = lambda side, group, own: F.struct(F.lit(side).alias("side"), group.alias("group"), own.alias("own"))
    nobody = F.when(F.lit(False), pair)
    keys = F.array_compact(F.array(
        key("first", first, nobody), key("second", second, nobody),
        F.when(first.isNull() & second.isNull(), key("neither", first, pair))))
    row = F.struct("first_duplicate", "second_duplicate", "first_duplicate_group_id", "second_duplicate_group_id")
    return (rows.select(row.alias("_row"), F.explode(keys).alias("_key"))
            .groupBy("_key").agg(F.min("_row").alias("_row")).select("_row.*").distinct())


def review_queue_rows(fact: DataFrame, memberships: DataFrame, verdicts: DataFrame,
                      radius_km: float = 1.0, dates: DataFrame | None = None) -> DataFrame:
    """Unsettled pairs, one row per combination of their codes' groups, thinned."""
    cands = candidate_pairs(fact, radius_km, dates).select("first_duplicate", "second_duplicate")
    rows = (settle_pairs(cands, verdicts, memberships)
            .withColumn("first_duplicate_group_id", F.explode_outer("_first_groups"))
            .withColumn("second_duplicate_group_id", F.explode_outer("_second_groups")))
    return thin_review_pairs(rows)


def review_queue(fact: DataFrame, memberships: DataFrame, verdicts: DataFrame, ctx: RunContext,
                 dates: DataFrame | None = None) -> DataFrame:
    """Unsettled latest-date pairs that look like one home, thinned per group, for review."""
    return stamp_audit(review_queue_rows(fact, memberships, verdicts, ctx.radius_km, dates), ctx)


def review_queue_sorted(queue: DataFrame, fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The review queue numbered in display order: first advert's size, rooms, bathrooms, then keys."""
    from listingflow.operators.ordering import with_positions

    latest = latest_snapshot(fact, dates).where(F.col(CODE).isNotNull()).select(
        F.col(CODE).alias("first_duplicate"), F.col("size").alias("first_size"),
        F.col("rooms").alias("first_rooms"), F.col("bathrooms").alias("first_bathrooms"))
    rows = queue.select("first_duplicate", "second_duplicate", "first_duplicate_group_id",
                        "second_duplicate_group_id").join(latest, "first_duplicate", "left")
    order = [F.col(c).asc_nulls_first() for c in (
        "first_size", "first_rooms", "first_bathrooms", "first_duplicate", "second_duplicate",
        "first_duplicate_group_id", "second_duplicate_group_id")]
    return with_positions(rows, order).select(
        "position", "first_duplicate", "second_duplicate", "first_duplicate_group_id",
        "second_duplicate_group_id", "first_size", "first_rooms", "first_bathrooms")


def review_queue_scored(displayed: DataFrame, scores: DataFrame) -> DataFrame:
    """The review queue with its display positions and scores, numbered from the likeliest duplicate on.

    ``displayed`` is the result of ``review_queue_sorted``; ``scores`` has one
    row per pair. Equal scores follow the display order.
    """
    from listingflow.operators.ordering import with_positions

    keys = ["first_duplicate", "second_duplicate"]
    rows = displayed.withColumnRenamed("position", "display_position").join(scores, keys, "left")
    return with_positions(rows, [F.desc("score"), F.asc("display_position")], "likelihood_position").select(
        "likelihood_position", "display_position", *keys, "first_duplicate_group_id", "second_duplicate_group_id", "score")


# ---------------------------------------------------------------- membership checks

def never_scraped_members(memberships: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct memberships whose code is NULL or has no fact row, with their row counts."""
    codes = fact.where(F.col(CODE).isNotNull()).select(CODE).distinct()
    return (memberships.join(codes, CODE, "left_anti")
            .groupBy(CODE, GROUP).agg(F.count(F.lit(1)).alias("membership_rows")))


def repeated_memberships(memberships: DataFrame) -> DataFrame:
    """(code, group) stored more than once across both feeds (NULLs equal)."""
    return (memberships.groupBy(CODE, GROUP).agg(F.count(F.lit(1)).alias("membership_rows"))
            .where(F.col("membership_rows") >= 2))


def multi_group_codes(memberships: DataFrame) -> DataFrame:
    """Codes in two or more distinct groups, with the sorted list of those groups."""
    return (membership_keys(memberships).groupBy(CODE)
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.array_sort(F.collect_list(GROUP)).alias("group_ids"))
            .where(F.col("groups") >= 2))


def conflicting_verdicts(verdicts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Verdict pairs ('different homes') whose two codes share a group, one row per shared group."""
    from listingflow.operators.staging import canonical_verdicts

    keys = membership_keys(memberships)
    pairs = canonical_verdicts(verdicts).select("first_code", "second_code")
    g1 = keys.select(F.col(CODE).alias("first_code"), F.col(GROUP).alias(GROUP))
    g2 = keys.select(F.col(CODE).alias("second_code"), F.col(GROUP).alias(GROUP))
    return pairs.join(g1, "first_code").join(g2, ["second_code", GROUP]).select(
        "first_code", "second_code", GROUP)


def grouped_snapshots(fact: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every fact row with each of its membership groups (repeats multiply; NULL when none)."""
    m = memberships.where(F.col(CODE).isNotNull()).select(F.col(CODE).alias("_m_code"), GROUP)
    return (fact.select(CODE, DATE)
            .join(m, F.col(CODE) == F.col("_m_code"), "left")
            .select(CODE, DATE, GROUP))

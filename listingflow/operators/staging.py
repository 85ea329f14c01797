"""Staging models: pin source columns, turn keys into text, hash membership ids.

Keys become text because the published data model compares advert codes and
group ids as strings (so '10' sorts before '9'), and the review sheet already
stores them as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.context import RunContext
from listingflow.functions.scalar import key_to_string, scrape_date, stamp_audit, surrogate_key
from listingflow.schemas import ADVERT_COLUMNS, PAGE_COLUMNS

LOAD_KEYS = ["_dlt_load_id", "_dlt_id"]


def stage_listings(adverts: DataFrame, ctx: RunContext) -> DataFrame:
    """The 70 advert columns in source order, the code as decimal text, then audit columns.

    A bag: repeated input rows stay repeated and nothing is filtered.
    """
    if adverts.columns != ADVERT_COLUMNS:
        adverts = adverts.select(*ADVERT_COLUMNS)
    return stamp_audit(adverts.withColumn("property_code", key_to_string("property_code")), ctx)


def stage_pages(pages: DataFrame, ctx: RunContext) -> DataFrame:
    """The 13 result-page columns unchanged, then audit columns."""
    if pages.columns != PAGE_COLUMNS:
        pages = pages.select(*PAGE_COLUMNS)
    return stamp_audit(pages, ctx)


def stage_loads(loads: DataFrame, ctx: RunContext) -> DataFrame:
    """Load metadata with the commit instant turned into the UTC scrape date.

    Status is carried, never filtered: a failed load still dates its adverts.
    """
    return stamp_audit(
        loads.select(
            "load_id", "schema_name", "status",
            scrape_date("inserted_at").alias("dlt_scrape_date"),
            "schema_version_hash",
        ),
        ctx,
    )


def _stage_memberships(raw: DataFrame, a: str, b: str, ctx: RunContext) -> DataFrame:
    keyed = raw.select(
        key_to_string(a).alias(a), key_to_string(b).alias(b), *LOAD_KEYS
    ).distinct()
    return stamp_audit(keyed.select(surrogate_key(a, b).alias("ID"), a, b, *LOAD_KEYS), ctx)


def stage_reviewed_duplicates(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Reviewer-confirmed memberships: text keys kept exactly as uploaded, a hashed id,
    whole-row de-duplication (a re-upload with a new row id stays)."""
    return _stage_memberships(raw, "property_code", "duplicate_group_id", ctx)


def stage_additional_duplicates(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """The automatic duplicate finder's memberships, staged like the reviewed ones."""
    return _stage_memberships(raw, "property_code", "duplicate_group_id", ctx)


def stage_distinct_verdicts(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Reviewer verdicts that two codes are different homes; the id depends on orientation."""
    return _stage_memberships(raw, "property_code_1", "property_code_2", ctx)


def combine_memberships(additional: DataFrame, reviewed: DataFrame, ctx: RunContext) -> DataFrame:
    """Bag union of both staged membership feeds, re-stamped for the run.

    Nothing is de-duplicated here: a membership in both feeds, or uploaded
    twice, appears once per staged row, and every group count downstream sees it.
    """
    cols = ["ID", "property_code", "duplicate_group_id", *LOAD_KEYS]
    return stamp_audit(additional.select(*cols).unionByName(reviewed.select(*cols)), ctx)


def distinct_pairs(staged_verdicts: DataFrame, ctx: RunContext) -> DataFrame:
    """The curated table of pairs known to be different homes."""
    cols = ["ID", "property_code_1", "property_code_2", *LOAD_KEYS]
    return stamp_audit(staged_verdicts.select(*cols), ctx)


def memberships_distinct(memberships: DataFrame) -> DataFrame:
    """Distinct (code, group) memberships with both keys present, for the corrected reports."""
    return (memberships
            .where(F.col("property_code").isNotNull() & F.col("duplicate_group_id").isNotNull())
            .select("property_code", "duplicate_group_id")
            .distinct())


def canonical_verdicts(verdicts: DataFrame) -> DataFrame:
    """Each unordered verdict pair once: (smaller code, larger code) in binary text order.

    Verdicts with a NULL side are dropped first, because ``least`` would skip the NULL.
    ``verdict_rows`` counts the distinct verdict rows naming the pair.
    """
    a, b = F.col("property_code_1"), F.col("property_code_2")
    return (verdicts
            .where(a.isNotNull() & b.isNotNull())
            .select("property_code_1", "property_code_2", *LOAD_KEYS)
            .distinct()
            .groupBy(F.least(a, b).alias("first_code"), F.greatest(a, b).alias("second_code"))
            .agg(F.count(F.lit(1)).alias("verdict_rows")))

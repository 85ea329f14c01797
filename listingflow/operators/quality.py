"""Checks on raw sources and on the invariants the model documentation states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.sources.readers import Sources


def _profile(name: str, df: DataFrame, null_key: Column, dangling: Column) -> DataFrame:
    """One row for one source; the distinct count and the dangling count are scalar subqueries.

    Rows are told apart by a SHA-256 digest, so wide rows are not shuffled. 0.0
    and -0.0 are equal, but not as text: adding 0.0 makes them the same.
    """
    values = [(F.col(f.name) + 0.0).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema]
    whole = F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    distinct_rows = df.select(F.unhex(F.sha2(whole, 256))).distinct().agg(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(null_key).alias("null_keys")).select(
        F.lit(name).alias("source"), "rows",
        (F.col("rows") - distinct_rows).alias("repeated_rows"), "null_keys",
        dangling.cast("long").alias("dangling_refs"))


def source_profile(s: Sources) -> DataFrame:
    """Row counts, exact repeats, NULL keys and references that lead nowhere, per raw source."""
    code, group = F.col("property_code"), F.col("duplicate_group_id")
    adverts_dangling = (s.adverts.join(s.result_pages.select(F.col("_dlt_id").alias("_p")),
                                       F.col("_dlt_parent_id") == F.col("_p"), "left_anti")
                        .agg(F.count(F.lit(1))).scalar())
    pages_dangling = (s.result_pages.join(s.scrape_loads.select("load_id"),
                                          F.col("_dlt_load_id") == F.col("load_id"), "left_anti")
                      .agg(F.count(F.lit(1))).scalar())
    zero = F.lit(0)
    parts = [
        _profile("adverts", s.adverts, code.isNull(), adverts_dangling),
        _profile("result_pages", s.result_pages, F.col("_dlt_id").isNull(), pages_dangling),
        _profile("scrape_loads", s.scrape_loads, F.col("load_id").isNull(), zero),
        _profile("additional_duplicates", s.additional_duplicates, code.isNull() | group.isNull(), zero),
        _profile("upload_duplicates", s.upload_duplicates, code.isNull() | group.isNull(), zero),
        _profile("upload_distinct", s.upload_distinct,
                 F.col("property_code_1").isNull() | F.col("property_code_2").isNull(), zero),
    ]
    return reduce(DataFrame.unionByName, parts)


def _violations(name: str, df: DataFrame, distinct_of: DataFrame) -> DataFrame:
    distinct_count = distinct_of.agg(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit(name).alias("invariant"),
        (F.col("_rows") - distinct_count).alias("violations")).withColumn(
        "holds", F.col("violations") == 0)


def documented_invariants(fact: DataFrame, status: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Unique snapshot grain, unique membership ids and unique verdict ids, as violation counts."""
    return reduce(DataFrame.unionByName, [
        _violations("snapshot_code_date", fact,
                    fact.select("dlt_scrape_date", "property_code").distinct()),
        _violations("membership_id", status,
                    status.where(F.col("ID").isNotNull()).select("ID").distinct()),
        _violations("verdict_id", verdicts,
                    verdicts.where(F.col("ID").isNotNull()).select("ID").distinct()),
    ])

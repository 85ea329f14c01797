"""Approximate statistics: sketches that merge across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.snapshots import CODE

AGENCY = "contact_info__microsite_short_name"


def approx_distinct_codes_per_agency(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct advert codes per agency over all history, by HyperLogLog sketches.

    With 2^14 buckets the standard error is below 1%, so an estimate is off
    by more than 5% with negligible probability. Sketches of few codes list
    them and stay small, which suits the many small agencies. All agency-less
    rows form one row with agency NULL.
    """
    return fact.groupBy(F.col(AGENCY).alias("agency")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(CODE, log_buckets)).cast("double").alias("approx_codes"))


def approx_price_quantiles_latest(latest_inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile price per (municipality, operation) of the de-duplicated latest inventory.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most n / accuracy.
    """
    priced = latest_inventory.where(F.col("price").isNotNull())
    return (priced.groupBy("municipality", "operation")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"))
            .select("municipality", "operation", "listings",
                    F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price")))

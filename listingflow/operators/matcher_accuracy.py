"""How well the duplicate matcher does on pairs that were audited outside the review loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.scalar import haversine_km
from listingflow.operators.matcher import TrainedMatcher, advert_profiles, score_pairs
from listingflow.operators.snapshots import CODE

THRESHOLDS = list(range(0, 101, 10))


def audited_keys(audited: DataFrame) -> DataFrame:
    """Each unordered pair of codes an audit names, whatever it found: these stay out of the training."""
    one, other = F.col("property_code_1").cast("string"), F.col("property_code_2").cast("string")
    return (audited.where(one.isNotNull() & other.isNotNull())
            .select(F.least(one, other).alias("first_duplicate"), F.greatest(one, other).alias("second_duplicate"), "same_home"))


def judged_pairs(audited: DataFrame) -> DataFrame:
    """(first_duplicate, second_duplicate, same_home): pairs of two codes with one finding; contradicted ones are left out."""
    found = audited_keys(audited).where(F.col("same_home").isNotNull() & (F.col("first_duplicate") != F.col("second_duplicate")))
    return (found.groupBy("first_duplicate", "second_duplicate")
            .agg(F.min("same_home").alias("same_home"), F.max("same_home").alias("_most"))
            .where(F.col("same_home") == F.col("_most")).drop("_most"))


def _scopes(pairs: DataFrame, profiles: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of seen adverts, once in scope 'all' and again in 'candidate' if they meet the match rule."""
    for side in ("first", "second"):
        pairs = pairs.join(profiles.select(F.col(CODE).alias(f"{side}_duplicate"), *(
            F.col(c).alias(f"_{side}_{c}") for c in ("price", "agency", "latitude", "longitude"))), f"{side}_duplicate")
    near = haversine_km("_first_latitude", "_first_longitude", "_second_latitude", "_second_longitude") < radius_km
    alike = near & (F.col("_first_price") == F.col("_second_price")) & (F.col("_first_agency") != F.col("_second_agency"))
    scopes = F.array_compact(F.array(F.lit("all"), F.when(alike, F.lit("candidate"))))
    return pairs.select("first_duplicate", "second_duplicate", "same_home", F.explode(scopes).alias("scope"))


def threshold_table(scored: DataFrame) -> DataFrame:
    """Precision and recall by scope and threshold from (scope, same_home, score), in one pass over the pairs.

    Pairs are counted by how many thresholds they reach; sums over these few
    counts give each threshold's row. Ratios are NULL where nothing is divided.
    """
    reached = F.aggregate(F.array(*(F.lit(t / 100) for t in THRESHOLDS)), F.lit(0),
                          lambda n, t: n + (F.col("score") >= t).cast("int"))
    counts = (scored.groupBy("scope", reached.alias("_reached"))
              .agg(F.count(F.lit(1)).alias("_pairs"), F.sum(F.col("same_home").cast("long")).alias("_same")))
    wanted = (scored.sparkSession.range(1)
              .select(F.explode(F.array(F.lit("all"), F.lit("candidate"))).alias("scope"))
              .select("scope", F.posexplode(F.array(*map(F.lit, THRESHOLDS))).alias("_at", "threshold_percent")))
    flagged = F.col("_reached") > F.col("_at")
    total = lambda column, condition=F.lit(True): F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("long")
    rows = wanted.join(counts, "scope", "left").groupBy("scope", F.col("threshold_percent").cast("long").alias("threshold_percent")).agg(
        total("_pairs").alias("pairs"), total("_same").alias("same_home_pairs"),
        total("_pairs", flagged).alias("flagged"), total("_same", flagged).alias("correct"))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return rows.withColumns({"precision": ratio("correct", "flagged"), "recall": ratio("correct", "same_home_pairs")})


def matcher_accuracy(trained: TrainedMatcher, audited: DataFrame, fact: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """The threshold table of a matcher that was trained without the audited pairs."""
    pairs = _scopes(judged_pairs(audited), advert_profiles(fact), radius_km).checkpoint()
    scores = score_pairs(trained, pairs.where("scope = 'all'"), fact)
    return threshold_table(pairs.join(scores, ["first_duplicate", "second_duplicate"]))

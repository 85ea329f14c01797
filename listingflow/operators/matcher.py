"""A learned duplicate matcher: is a pair of adverts the same home?

Labels come from the review loop: codes sharing a group are the same home
(label 1), reviewer verdicts say two codes are different homes (label 0).
Each pair is described by how far apart the two adverts are in price,
place, size, rooms, bathrooms and agency, using each code's last sighting.
A logistic regression (Spark ML, trained in the executors) turns the
features into a probability, used to order the review queue.

Positive pairs are taken as a star per group (every member with the group's
smallest code), so their number grows with the memberships, not with the
square of a group's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.scalar import haversine_km
from listingflow.operators.snapshots import CODE, last_sighting_rows

AGENCY = "contact_info__microsite_short_name"
FEATURES = ["price_gap", "price_missing", "log_distance_km", "place_missing", "size_gap",
            "rooms_gap", "bathrooms_gap", "same_agency", "both_private"]


@dataclass
class TrainedMatcher:
    """``model`` is None where the labels lack a class; every pair then scores ``prior``."""

    model: PipelineModel | None
    metrics: dict
    prior: float


def advert_profiles(fact: DataFrame) -> DataFrame:
    """Each code's attributes on the last date it was seen."""
    return last_sighting_rows(fact).select(
        CODE, "price", "size", "rooms", "bathrooms", "latitude", "longitude",
        F.coalesce(F.col(AGENCY), F.lit("-")).alias("agency"))


def pair_features(pairs: DataFrame, profiles: DataFrame, a: str = "first_duplicate",
                  b: str = "second_duplicate") -> DataFrame:
    """Attach the two profiles and compute the comparison features (no NULLs left)."""
    pa = profiles.select(*[F.col(c).alias(f"a_{c}") for c in profiles.columns])
    pb = profiles.select(*[F.col(c).alias(f"b_{c}") for c in profiles.columns])
    x = (pairs.join(pa, pairs[a] == pa[f"a_{CODE}"], "inner")
         .join(pb, pairs[b] == pb[f"b_{CODE}"], "inner"))
    price_ok = F.coalesce((F.col("a_price") > 0) & (F.col("b_price") > 0), F.lit(False))
    place_ok = (F.col("a_latitude").isNotNull() & F.col("a_longitude").isNotNull()
                & F.col("b_latitude").isNotNull() & F.col("b_longitude").isNotNull())
    dist = haversine_km("a_latitude", "a_longitude", "b_latitude", "b_longitude")
    # NULL, as for an unknown size, where both sizes are 0.
    size_gap = F.try_divide(F.abs(F.col("a_size") - F.col("b_size")).cast("double"),
                            F.greatest(F.col("a_size"), F.col("b_size")).cast("double"))
    return x.select(
        *[c for c in pairs.columns],
        F.when(price_ok, F.abs(F.log(F.col("a_price")) - F.log(F.col("b_price")))).otherwise(0.0)
        .alias("price_gap"),
        (~price_ok).cast("double").alias("price_missing"),
        F.when(place_ok, F.log1p(dist)).otherwise(0.0).alias("log_distance_km"),
        (~place_ok).cast("double").alias("place_missing"),
        F.coalesce(size_gap, F.lit(1.0)).alias("size_gap"),
        F.coalesce(F.abs(F.col("a_rooms") - F.col("b_rooms")), F.lit(3)).cast("double").alias("rooms_gap"),
        F.coalesce(F.abs(F.col("a_bathrooms") - F.col("b_bathrooms")), F.lit(3)).cast("double")
        .alias("bathrooms_gap"),
        (F.col("a_agency") == F.col("b_agency")).cast("double").alias("same_agency"),
        ((F.col("a_agency") == "-") & (F.col("b_agency") == "-")).cast("double").alias("both_private"),
    )


def labelled_pairs(distinct_members: DataFrame, verdict_pairs: DataFrame) -> DataFrame:
    """(first_duplicate, second_duplicate, label): star pairs of each group (1) and verdicts (0)."""
    heads = distinct_members.groupBy("duplicate_group_id").agg(F.min(CODE).alias("_head"))
    positives = (distinct_members.join(heads, "duplicate_group_id")
                 .where(F.col(CODE) != F.col("_head"))
                 .select(F.col("_head").alias("first_duplicate"),
                         F.col(CODE).alias("second_duplicate"))
                 .distinct().withColumn("label", F.lit(1.0)))
    negatives = (verdict_pairs.where(F.col("first_code") != F.col("second_code"))
                 .select(F.col("first_code").alias("first_duplicate"),
                         F.col("second_code").alias("second_duplicate"))
                 .withColumn("label", F.lit(0.0)))
    return positives.unionByName(negatives)


def _with_score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the probability of label 1, as a plain expression of the features.

    A fitted regression keeps the session of its training summary, which
    cannot be sent to tasks once the session has observed a metric.
    """
    _, scaler, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, mean, spread, weight in zip(FEATURES, scaler.mean.toArray(), scaler.std.toArray(),
                                          regression.coefficients.toArray()):
        if spread > 0:
            margin = margin + (F.col(name) - float(mean)) * float(weight / spread)
    return features.withColumn("score", 1 / (1 + F.exp(-margin)))


def _label_counts(data: DataFrame) -> dict[float, int]:
    return {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}


def without_pairs(labelled: DataFrame, excluded: DataFrame) -> DataFrame:
    """Labelled pairs that ``excluded`` names in neither orientation."""
    keys = excluded.select(F.least("first_duplicate", "second_duplicate").alias("_k1"),
                           F.greatest("first_duplicate", "second_duplicate").alias("_k2"))
    return labelled.join(keys, (F.least("first_duplicate", "second_duplicate") == F.col("_k1"))
                         & (F.greatest("first_duplicate", "second_duplicate") == F.col("_k2")), "left_anti")


def train_matcher(fact: DataFrame, distinct_members: DataFrame, verdict_pairs: DataFrame,
                  reg_param: float = 0.01, holdout: int = 5, excluded: DataFrame | None = None) -> TrainedMatcher:
    """Fit the matcher to all labelled pairs but those of ``excluded``.

    The reported AUC is that of a first fit, which leaves out one pair in
    ``holdout`` (by a hash of its codes), on the pairs left out. With no
    labels, or labels of one class, there is nothing to fit: every pair
    scores the share of positive labels, counting one more of each class.
    """
    bucket = F.pmod(F.xxhash64("first_duplicate", "second_duplicate"), F.lit(holdout))
    labelled = labelled_pairs(distinct_members, verdict_pairs)
    if excluded is not None:
        labelled = without_pairs(labelled, excluded)
    data = (pair_features(labelled, advert_profiles(fact))
            .withColumn("_holdout", bucket == 0).checkpoint(eager=True))
    counts = _label_counts(data)
    positives, negatives = counts.get(1.0, 0), counts.get(0.0, 0)
    metrics = {"positives": float(positives), "negatives": float(negatives)}
    prior = (positives + 1) / (positives + negatives + 2)
    if not positives or not negatives:
        return TrainedMatcher(None, metrics, prior)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=100, standardization=False),
    ])
    train, held = data.where(~F.col("_holdout")), data.where(F.col("_holdout"))
    if len(_label_counts(train)) == len(_label_counts(held)) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
        metrics["holdout_auc"] = float(evaluator.evaluate(_with_score(pipeline.fit(train), held)))
    return TrainedMatcher(pipeline.fit(data), metrics, prior)


def matcher_summary(spark, trained: TrainedMatcher) -> DataFrame:
    """(term, value): the model's weights on standardised features, its intercept and its metrics."""
    rows = []
    if trained.model:
        lr = trained.model.stages[-1]
        rows = [(f"weight_{name}", float(w)) for name, w in zip(FEATURES, lr.coefficients.toArray())]
        rows.append(("intercept", float(lr.intercept)))
    rows.extend(sorted(trained.metrics.items()))
    return spark.createDataFrame(rows, "term string, value double")


def score_pairs(trained: TrainedMatcher, pairs: DataFrame, fact: DataFrame) -> DataFrame:
    """Probability that each pair is one home. Pairs whose adverts lack a profile keep a NULL score."""
    keys = pairs.select("first_duplicate", "second_duplicate")
    if trained.model is None:
        return keys.withColumn("score", F.lit(trained.prior))
    scored = _with_score(trained.model, pair_features(keys, advert_profiles(fact)))
    return keys.join(scored.select("first_duplicate", "second_duplicate", "score"),["first_duplicate", "second_duplicate"], "left")

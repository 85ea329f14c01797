"""Estimates within their error bounds, clusters equal to union-find, and the matcher's guarantees."""

import math

import pytest
from pyspark.sql import functions as F

from listingflow import jobs
from listingflow.context import default_context
from listingflow.operators import estimates, matcher
from listingflow.operators.staging import canonical_verdicts
from listingflow.plans.models import ModelGraph
from tests.builders import make_sources


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: sorted(g) for g in groups.values() for x in g}


def test_distinct_codes_per_agency_within_five_percent(spark, sf001):
    fact = jobs.graph(spark, sf001).fact
    exact = {r.agency: r.n for r in fact.groupBy(F.col("contact_info__microsite_short_name").alias("agency"))
             .agg(F.count_distinct("property_code").alias("n")).collect()}
    got = {r.agency: r.approx_codes for r in jobs.approx_distinct_codes_per_agency(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for agency, n in exact.items():
        assert abs(got[agency] - n) <= 0.05 * n, agency


def test_distinct_codes_of_thousands_of_small_agencies(spark):
    fact = spark.range(60_000).selectExpr(
        "cast(id % 4000 as string) as contact_info__microsite_short_name", "cast(id as string) as property_code")
    got = estimates.approx_distinct_codes_per_agency(fact)
    assert got.count() == 4000
    assert got.where("abs(approx_codes - 15) > 0.05 * 15").count() == 0


def _matched(spark, reviewed, verdicts):
    """Scores of one pair of made-up adverts of size 0 after training on the given labels."""
    adverts = [{"code": c, "date": 1, "size": 0.0, "price": 100.0 * c} for c in range(1, 9)]
    g = ModelGraph(make_sources(spark, adverts, reviewed=reviewed, verdicts=verdicts, dates=(1,)), default_context())
    trained = matcher.train_matcher(g.fact, g["memberships_distinct"], canonical_verdicts(g["stage_distinct_verdicts"]))
    pairs = spark.createDataFrame([("7", "8")], "first_duplicate string, second_duplicate string")
    assert matcher.matcher_summary(spark, trained).where("term = 'positives'").count() == 1
    return [r.score for r in matcher.score_pairs(trained, pairs, g.fact).collect()]


def test_matcher_without_labels_or_with_one_class(spark):
    assert _matched(spark, [], []) == [0.5]
    assert _matched(spark, [("1", "g"), ("2", "g")], []) == [pytest.approx(2 / 3)]


def test_matcher_takes_sizes_of_zero(spark):
    score, = _matched(spark, [("1", "g"), ("2", "g")], [("3", "5"), ("4", "6")])
    assert 0 <= score <= 1


def test_price_quantiles_within_rank_bounds(spark, sf001):
    inventory = jobs.unique_listings_latest(spark, sf001)
    full = jobs.graph(spark, sf001)["unique_listings_latest"].where(F.col("price").isNotNull())
    prices = {}
    for r in full.select("municipality", "operation", "price").collect():
        prices.setdefault((r.municipality, r.operation), []).append(r.price)
    rows = jobs.approx_price_quantiles_latest(spark, sf001).collect()
    assert inventory.count() >= sum(r.listings for r in rows)
    assert {(r.municipality, r.operation) for r in rows} == prices.keys()
    for r in rows:
        ps = prices[(r.municipality, r.operation)]
        n = len(ps)
        assert r.listings == n
        for q, v in ((0.5, r.median_price), (0.9, r.p90_price)):
            assert sum(p < v for p in ps) <= q * n + 0.01 * n
            assert sum(p <= v for p in ps) >= q * n - 0.01 * n


def test_merged_groups_equal_union_find(spark, sf001):
    members = jobs.memberships_distinct(spark, sf001).collect()
    by_group = {}
    for r in members:
        by_group.setdefault(r.duplicate_group_id, []).append(r.property_code)
    links = [(ms[0], m) for ms in by_group.values() for m in ms]
    comp = union_find(links)
    got = {r.property_code: r for r in jobs.merged_duplicate_groups(spark, sf001).collect()}
    assert got.keys() == comp.keys()
    for code, r in got.items():
        assert r.component_id == comp[code][0]
        assert r.component_size == len(comp[code])
        groups = {g for g, ms in by_group.items() if ms[0] in comp[code]}
        assert r.component_groups == len(groups)


def test_suggested_clusters_equal_union_find(spark, sf001):
    pairs = [(r.first_duplicate, r.second_duplicate) for r in jobs.unsettled_pairs(spark, sf001).collect()]
    comp = union_find(pairs)
    got = {r.property_code: r for r in jobs.suggested_duplicate_clusters(spark, sf001).collect()}
    assert got.keys() == comp.keys()
    for code, r in got.items():
        assert (r.cluster_id, r.cluster_size) == (comp[code][0], len(comp[code]))
        assert r.cluster_pairs == sum(1 for a, _ in pairs if a in comp[code])


def test_matcher_scores_every_open_pair_deterministically(spark, sf001):
    pairs = {(r.first_duplicate, r.second_duplicate) for r in jobs.unsettled_pairs(spark, sf001).collect()}
    first = {(r.first_duplicate, r.second_duplicate): r.score
             for r in jobs.duplicate_pair_scores(spark, sf001).collect()}
    second = {(r.first_duplicate, r.second_duplicate): r.score
              for r in jobs.duplicate_pair_scores(spark, sf001).collect()}
    assert first.keys() == pairs
    assert all(0.0 <= s <= 1.0 for s in first.values())
    assert all(math.isclose(first[k], second[k], rel_tol=1e-9) for k in first)


def test_matcher_beats_chance_on_held_out_pairs(spark, sf001):
    summary = {r.term: r.value for r in jobs.duplicate_matcher_training(spark, sf001).collect()}
    assert summary["positives"] > 0 and summary["negatives"] > 0
    if "holdout_auc" in summary:
        assert summary["holdout_auc"] > 0.5

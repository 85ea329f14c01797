"""The date list behind the date bounds, and the price-change history, against brute force."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from listingflow import jobs
from listingflow.context import RunContext
from listingflow.operators import snapshots as snap
from listingflow.plans.models import ModelGraph
from listingflow.sources.readers import read_sources
from tests.builders import day, make_sources

CTX = RunContext("test-run", dt.datetime(2026, 5, 1))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scrape_dates_equal_fact_dates(spark, sf001, odd, which):
    location = sf001 if which == "sf0.01" else odd
    g = ModelGraph(read_sources(spark, location), CTX)
    from_fact = {r[0] for r in g.fact.select(snap.DATE).distinct().collect()}
    from_links = [r[0] for r in g.dates.collect()]
    assert len(from_links) == len(set(from_links))
    assert set(from_links) == from_fact


def test_scrape_dates_follow_a_stored_fact_table(spark):
    g = ModelGraph(make_sources(spark, [{"code": 1, "date": 1}, {"code": 2, "date": 3}]), CTX)
    assert {r[0] for r in g.dates.collect()} == {day(1), day(3)}
    g.replace("listing_snapshots", g.fact.where(g.fact[snap.DATE] == day(3)))
    assert {r[0] for r in g.dates.collect()} == {day(3)}


def brute_force_changes(rows):
    """rows: (code, date, price) fact rows; the previous priced sighting of each code."""
    out = set()
    by_code = {}
    for code, date, price in rows:
        if code is not None and price is not None:
            by_code.setdefault(code, []).append((date, price))
    for code, seen in by_code.items():
        seen.sort()
        for (d0, p0), (d1, p1) in zip(seen, seen[1:]):
            if p1 != p0:
                pct = (p1 - p0) / p0 * 100 if p0 != 0 else None
                out.add((code, d1, d0, p0, p1, p1 - p0, pct))
    return out


def test_price_changes_on_odd_rows(spark):
    # Made-up adverts: a drop, an unchanged price, a NULL price between two prices,
    # a change from a zero price, a code seen once and a NULL code.
    adverts = [
        {"code": 1, "date": 1, "price": 100.0}, {"code": 1, "date": 2, "price": 90.0},
        {"code": 1, "date": 4, "price": 90.0},
        {"code": 2, "date": 1, "price": 50.0}, {"code": 2, "date": 2, "price": None},
        {"code": 2, "date": 3, "price": 45.0},
        {"code": 3, "date": 1, "price": 0.0}, {"code": 3, "date": 3, "price": 10.0},
        {"code": 4, "date": 2, "price": 70.0},
        {"code": None, "date": 1, "price": 1.0, "id": "n1"}, {"code": None, "date": 2, "price": 2.0, "id": "n2"},
    ]
    g = ModelGraph(make_sources(spark, adverts), CTX)
    got = {tuple(r) for r in snap.price_changes(g.fact).collect()}
    fact_rows = [(r.property_code, r.dlt_scrape_date, r.price) for r in g.fact.collect()]
    assert got == brute_force_changes(fact_rows)
    assert {(r[0], r[1]) for r in got} == {("1", day(2)), ("2", day(3)), ("3", day(3))}


def test_price_changes_job_on_odd_tables(spark, odd):
    got = {tuple(r) for r in jobs.price_changes(spark, odd).collect()}
    fact_rows = [(r.property_code, r.dlt_scrape_date, r.price)
                 for r in jobs.graph(spark, odd).fact.collect()]
    assert got == brute_force_changes(fact_rows)


def test_stored_models_give_the_same_reports(spark, odd):
    # Storing the fact table, memberships and status once must not change any report.
    store = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/stored-models-test"
    lazy = jobs.graph(spark, odd)
    stored = jobs.graph(spark, odd, store=store)
    for name in ("market_flow", "listings_added", "unique_listings_latest", "review_queue"):
        assert sorted(map(tuple, stored[name].collect()), key=repr) == \
               sorted(map(tuple, lazy[name].collect()), key=repr), name


def test_repeats_of_a_negative_zero(spark):
    from listingflow.operators.quality import source_profile
    adverts = [{"code": 1, "date": 1, "id": "a", "latitude": 0.0}, {"code": 1, "date": 1, "id": "a", "latitude": -0.0}]
    sources = make_sources(spark, adverts)
    found = {r.source: r for r in source_profile(replace(sources, adverts=sources.adverts.withColumn("_dlt_list_idx", F.lit(0).cast("long")))).collect()}
    assert (found["adverts"].rows, found["adverts"].repeated_rows) == (2, 1)

"""Hand-worked inventory and flow case: four dates, five duplicate groups, one never-scraped member."""

import datetime as dt

import pytest

from listingflow.context import RunContext
from listingflow.operators import reports as rep
from listingflow.plans.models import ModelGraph
from tests.builders import day, make_sources

SEEN = {
    101: [1, 2, 3, 4], 102: [1, 2], 103: [2, 4], 201: [1, 2, 3, 4], 202: [1, 2],
    301: [2, 3, 4], 302: [2, 3, 4], 401: [2], 402: [3], 501: [1, 2], 502: [1, 2, 3],
    601: [3, 4],
}
GROUPS = [("201", "gA"), ("202", "gA"), ("301", "gB"), ("302", "gB"), ("401", "gC"),
          ("402", "gC"), ("501", "gD"), ("502", "gD"), ("601", "gE"), ("699", "gE")]
CTX = RunContext("test-run", dt.datetime(2026, 5, 1))


@pytest.fixture(scope="module")
def g(spark):
    adverts = [{"code": c, "date": d, "price": 1000.0 * c} for c, ds in SEEN.items() for d in ds]
    # 101 is listed twice on date 2; the row with the smaller id survives.
    adverts.append({"code": 101, "date": 2, "id": "101-2b", "price": 1.0})
    return ModelGraph(make_sources(spark, adverts, reviewed=GROUPS), CTX)


def codes_by_date(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["dlt_scrape_date"], []).append(r["property_code"])
    return {d: sorted(v) for d, v in out.items()}


def test_fact_table(g):
    fact = g.fact.collect()
    assert len(fact) == 29
    assert sorted(sum(1 for r in fact if r.dlt_scrape_date == day(n)) for n in (1, 2, 3, 4)) == [6, 6, 7, 10]
    on_d2 = [r for r in fact if r.property_code == "101" and r.dlt_scrape_date == day(2)]
    assert [r._dlt_id for r in on_d2] == ["101-2"]


def test_duplicate_status(g):
    rows = g.status.collect()
    assert len(rows) == 10
    assert sorted(r.duplicate_property_code for r in rows if r.advert_live) == ["201", "301", "302", "601"]
    ghost = [r for r in rows if r.duplicate_property_code == "699"][0]
    assert ghost.first_scrape_date is None and not ghost.advert_live


def test_daily_inventory(g):
    got = codes_by_date(g["unique_listings_daily"])
    assert got == {
        day(1): ["101", "102", "201", "501"],
        day(2): ["101", "102", "103", "201", "301", "401", "501"],
        day(3): ["101", "201", "301", "402", "502", "601"],
        day(4): ["101", "103", "201", "301", "601"],
    }


def test_latest_inventory(g):
    got = sorted((r.property_code, r.duplicate_group_id, r.live_listings, r.all_time_listings)
                 for r in g["unique_listings_latest"].collect())
    assert got == [("101", "-", 1, 1), ("103", "-", 1, 1), ("302", "gB", 2, 2)]


def test_latest_inventory_corrected(g):
    got = sorted((r.property_code, r.duplicate_group_id, r.live_listings, r.all_time_listings)
                 for r in rep.unique_listings_latest_corrected(g.fact, g["memberships_distinct"], CTX).collect())
    assert got == [("101", "-", 1, 1), ("103", "-", 1, 1), ("201", "gA", 1, 2),
                   ("302", "gB", 2, 2), ("601", "gE", 1, 2)]


def test_additions_and_removals(g):
    added = sorted((r.property_code, r.dlt_scrape_date, r.duplicate_adverts_added_count)
                   for r in g["listings_added"].collect())
    assert added == [("103", day(2), 0), ("301", day(2), 2), ("302", day(2), 2), ("401", day(2), 2)]
    removed = sorted((r.property_code, r.dlt_scrape_date) for r in g["listings_removed"].collect())
    assert removed == [("102", day(2)), ("401", day(2)), ("401", day(2))]
    link = g["listings_added"].where("property_code = '103'").first().lookup_link
    assert link == CTX.url_prefix + "103/"


def test_market_flow(g):
    got = [(r.dlt_scrape_date, r.properties_added, r.properties_removed)
           for r in g["market_flow"].collect()]
    assert got == [(day(4), 0, 0), (day(3), 0, 0), (day(2), 4, 3), (day(1), 0, 0)]


def test_corrected_flow(g):
    m = g["memberships_distinct"]
    added = sorted((r.property_code, r.dlt_scrape_date)
                   for r in rep.listings_added_corrected(g.fact, m, CTX).collect())
    assert added == [("103", day(2)), ("301", day(2)), ("401", day(2)), ("601", day(3))]
    removed = sorted((r.property_code, r.dlt_scrape_date)
                     for r in rep.listings_removed_corrected(g.fact, m, CTX).collect())
    assert removed == [("102", day(2)), ("402", day(3)), ("502", day(3))]
    flow = rep.market_flow(g.fact, rep.listings_added_corrected(g.fact, m, CTX),
                           rep.listings_removed_corrected(g.fact, m, CTX), CTX)
    assert [(r.properties_added, r.properties_removed) for r in flow.collect()] == \
        [(0, 0), (1, 2), (3, 1), (0, 0)]


def test_single_date_gives_zero_row(spark):
    one = ModelGraph(make_sources(spark, [{"code": 1, "date": 1}, {"code": 2, "date": 1}],
                                  dates=(1,)), CTX)
    assert one["listings_added"].count() == 0
    assert one["listings_removed"].count() == 0
    assert [(r.properties_added, r.properties_removed) for r in one["market_flow"].collect()] == [(0, 0)]


def test_empty_feedback_keeps_everything(spark):
    adverts = [{"code": c, "date": d} for c, ds in SEEN.items() for d in ds]
    plain = ModelGraph(make_sources(spark, adverts), CTX)
    assert plain["unique_listings_daily"].count() == plain.fact.count()
    rows = plain["unique_listings_latest"].collect()
    assert {(r.duplicate_group_id, r.live_listings, r.all_time_listings) for r in rows} == {("-", 1, 1)}

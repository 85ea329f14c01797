"""Publishing by name: what another session reads, and that a failed run changes nothing."""

import datetime as dt
import os
import tempfile

import pytest

from listingflow import jobs
from listingflow.context import RunContext
from listingflow.plans import catalog
from listingflow.plans.models import ModelGraph
from listingflow.plans.refresh import RunFailed
from listingflow.sources.readers import SOURCE_NAMES, MissingColumnError, read_source, read_sources
from listingflow.streaming.jobs import source_stream
from tests.helpers import diff, spark_rows

CTX = RunContext("catalog-1", dt.datetime(2026, 5, 1))


@pytest.fixture(scope="module")
def small(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, small):
    spark.sql("CREATE SCHEMA IF NOT EXISTS landing")
    names = {name: f"landing.feed_{i}" for i, name in enumerate(SOURCE_NAMES)}
    for name, table in names.items():
        spark.catalog.createTable(table, path=f"{small}/{name}.parquet", source="parquet")
    return names


def _published(session):
    """Every published name with its columns and rows, as a session of its own reads them."""
    return {name: (session.table(name).columns, sorted(spark_rows(session.table(name)), key=repr))
            for name in (f"{layer}.{model}" for model, layer in catalog.PUBLISHED.items())}


def test_names_hold_the_models_and_survive_failed_runs(spark, small, tables):
    target = tempfile.mkdtemp(prefix="lf-catalog-")
    listed = {r.name: r for r in catalog.refresh_catalog(spark, tables, target, CTX).collect()}
    assert len(listed) == 15 and "combine_memberships" not in listed
    published, models = _published(spark.newSession()), ModelGraph(read_sources(spark, small), CTX)
    for name, row in listed.items():
        columns, rows = published[f"{row.layer}.{name}"]
        expected = models[name]
        assert row.kind == ("view" if row.layer == "staging" else "table")
        assert columns == expected.columns and row.column_count == len(columns)
        assert row.rows == len(rows)
        got = sorted(spark_rows(expected), key=repr)
        assert rows == got, (name, diff(rows, got))

    # The audit stamps of a later run are seen in all of them, and nothing is added.
    later = RunContext("catalog-2", dt.datetime(2026, 5, 2))
    catalog.refresh_catalog(spark, tables, target, later)
    second = _published(spark.newSession())
    assert {name: len(rows) for name, (_, rows) in second.items()} == {name: len(rows) for name, (_, rows) in published.items()}
    assert all("catalog-2" in row for _, rows in second.values() for row in rows)

    # Made-up faults: a source table without a declared column, a missing one, and a name that cannot be replaced.
    spark.table(tables["adverts"]).drop("price").write.saveAsTable("landing.no_price")
    for broken in ({"adverts": "landing.no_price"}, {"upload_distinct": "landing.nowhere"}):
        with pytest.raises(RunFailed):
            catalog.refresh_catalog(spark, tables | broken, target, RunContext("catalog-3", dt.datetime(2026, 5, 3)))
    with pytest.raises(ValueError, match="upload_distinct"):
        catalog.read_catalog_sources(spark, {n: t for n, t in tables.items() if n != "upload_distinct"})
    with pytest.raises(Exception):
        catalog.switch_names(spark, {"staging.stage_listings": "SELECT 1 AS one"},
                             {"curated.distinct_pairs": f"{target}/nothing-here"})
    assert _published(spark.newSession()) == second


def test_any_file_without_a_declared_column_is_an_error(spark, small):
    adverts = spark.read.parquet(f"{small}/adverts.parquet").limit(20).coalesce(1)
    for names in (("a", "b"), ("b", "a")):
        root = tempfile.mkdtemp(prefix="lf-files-")
        for name, part in zip(names, (adverts, adverts.drop("price"))):
            part.write.parquet(f"{root}/adverts.parquet/{name}")
            for file in os.listdir(f"{root}/adverts.parquet/{name}"):
                if file.endswith(".parquet"):
                    os.link(f"{root}/adverts.parquet/{name}/{file}", f"{root}/adverts.parquet/{name}.parquet")
        with pytest.raises(MissingColumnError, match="price"):
            source_stream(spark, root, "adverts")
        flat = tempfile.mkdtemp(prefix="lf-files-")
        os.mkdir(f"{flat}/adverts.parquet")
        for name in names:
            os.link(f"{root}/adverts.parquet/{name}.parquet", f"{flat}/adverts.parquet/{name}.parquet")
        with pytest.raises(MissingColumnError, match="price"):
            read_source(spark, flat, "adverts")
    sound = tempfile.mkdtemp(prefix="lf-files-")
    adverts.repartition(3).write.parquet(f"{sound}/adverts.parquet")
    assert read_source(spark, sound, "adverts").count() == 20


def test_scored_queue(spark, sf001):
    queue, scored = jobs.review_queue(spark, sf001).collect(), jobs.review_queue_scored(spark, sf001).collect()
    keys = ["first_duplicate", "second_duplicate", "first_duplicate_group_id", "second_duplicate_group_id"]
    key = lambda row: tuple(row[k] for k in keys)
    assert sorted(map(key, queue), key=repr) == sorted(map(key, scored), key=repr)
    displayed = {key(r): r.position for r in jobs.review_queue_sorted(spark, sf001).collect()}
    assert all(displayed[key(r)] == r.display_position and 0 <= r.score <= 1 for r in scored)
    ranked = sorted(scored, key=lambda r: (-r.score, r.display_position))
    assert [r.likelihood_position for r in ranked] == list(range(1, len(queue) + 1))
    assert len({(r.first_duplicate, r.second_duplicate, r.score) for r in scored}) == len({(r.first_duplicate, r.second_duplicate) for r in scored})

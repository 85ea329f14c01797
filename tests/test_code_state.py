"""The stored state of codes: equal to the sighting rows, and the same whether updated or built anew."""

import random

from pyspark.sql import functions as F

from listingflow.context import default_context
from listingflow.operators import snapshots as snap
from listingflow.plans.models import ModelGraph
from tests.builders import day, make_sources
from tests.helpers import spark_rows


def _fact(spark, seed):
    """Made-up adverts on eight dates; another seed gives other rows for the same codes."""
    rng, adverts = random.Random(seed), []
    for code in [None, *range(40)]:
        for date in range(1, 9):
            if rng.random() < 0.5:
                adverts.append({"code": code, "date": date, "price": rng.choice([None, 1.0, 2.0]), "rooms": rng.randint(1, 5)})
    return ModelGraph(make_sources(spark, adverts, dates=range(1, 9)), default_context()).fact.checkpoint()


def test_state_holds_the_boundary_sightings(spark):
    fact = _fact(spark, 1)
    state = snap.code_state(fact)
    for side, rows in (("first", snap.first_sightings(fact)), ("latest", snap.last_sightings(fact))):
        assert sorted(spark_rows(snap.boundary_sightings(state, side)), key=repr) == sorted(spark_rows(rows), key=repr)


def test_updated_state_equals_a_new_one(spark):
    before, after = _fact(spark, 1), _fact(spark, 2)
    for changed in ([8], [1, 4], [3, 8], list(range(1, 9))):
        dates = [day(n) for n in changed]
        old = before if changed != [8] else before.where(F.col("dlt_scrape_date") < day(8))
        rest = old.where(~F.col("dlt_scrape_date").isin(dates))
        fact = rest.unionByName(after.where(F.col("dlt_scrape_date").isin(dates))).checkpoint()
        renewed = spark.createDataFrame([(d,) for d in dates], "dlt_scrape_date date")
        updated = snap.updated_code_state(snap.code_state(old), fact, renewed)
        assert sorted(spark_rows(updated), key=repr) == sorted(spark_rows(snap.code_state(fact)), key=repr), changed

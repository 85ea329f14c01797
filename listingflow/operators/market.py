"""Homes and prices over time: spells on the market, and a like-for-like price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.snapshots import CODE, DATE, date_index, max_date


def home_market_spells(fact: DataFrame, merged_groups: DataFrame, dates: DataFrame | None = None,
                       max_missed: int = 1) -> DataFrame:
    """Each home's spells on the market, with dates, adverts and asking prices.

    A home is a cluster of ``merged_groups``, or a single code outside any. A
    spell goes on while at most ``max_missed`` observed dates lie between one
    sighting and the next, so one partial scrape ends nothing. Prices are the
    home's lowest on the first and last date. NULL codes belong to no home.

    Sightings are reduced to one row per home and date before the window, so
    a home's window never holds more rows than there are dates, however many
    adverts show it.
    """
    homes = merged_groups.select(CODE, F.col("component_id").alias("_cluster"))
    seen = (fact.where(F.col(CODE).isNotNull()).select(CODE, DATE, "price").join(homes, CODE, "left")
            .select(F.coalesce("_cluster", CODE).alias("home_id"), CODE, DATE, "price"))
    by_date = Window.partitionBy("home_id").orderBy("_idx")
    missed = F.col("_idx") - F.lag("_idx").over(by_date) - 1
    daily = (seen.groupBy("home_id", DATE).agg(F.min("price").alias("_price"))
             .join(date_index(fact, dates), DATE)
             .withColumn("_new", (missed.isNull() | (missed > max_missed)).cast("long"))
             .withColumn("spell", F.sum("_new").over(by_date)))
    adverts = (seen.join(daily.select("home_id", DATE, "spell"), ["home_id", DATE])
               .groupBy("home_id", "spell").agg(F.count_distinct(CODE).alias("adverts")))
    spells = daily.groupBy("home_id", "spell").agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"), F.count(F.lit(1)).alias("dates_seen"),
        F.min_by("_price", DATE).alias("first_price"), F.max_by("_price", DATE).alias("last_price"))
    return spells.join(adverts, ["home_id", "spell"]).select(
        "home_id", "spell", "first_date", "last_date", "dates_seen", "adverts", "first_price", "last_price",
        (F.col("last_date") == max_date(fact, dates)).alias("on_market"))


def asking_price_index(fact: DataFrame) -> DataFrame:
    """Per municipality, operation and date, an index of asking prices that follows the same adverts.

    Every advert's price is divided by its own price on the last date before
    (in the same municipality and operation, however long ago). The index
    moves by the geometric mean of these ratios, so homes that come or go
    don't move it. It starts at 100. NULL texts form a value of their own;
    rows without a code or a positive finite price don't count.
    """
    area = ["municipality", "operation"]
    priced = fact.where(F.col(CODE).isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    before = F.lag("price").over(Window.partitionBy(CODE, *area).orderBy(DATE))
    moves = (priced.select(*area, DATE, (F.log("price") - F.log(before)).alias("_move"))
             .groupBy(*area, DATE)
             .agg(F.count(F.lit(1)).alias("adverts"), F.count("_move").alias("matched_adverts"),
                  F.coalesce(F.avg("_move"), F.lit(0.0)).alias("_mean")))
    # One row per date, so an area's window stays small.
    so_far = F.sum("_mean").over(Window.partitionBy(*area).orderBy(DATE))
    return moves.select(*area, DATE, "adverts", "matched_adverts", (100 * F.exp(so_far)).alias("price_index"))

"""Small made-up sources for tests: adverts dated through one page and one load per date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from listingflow.schemas import ADVERT_COLUMNS, SOURCE_SCHEMAS
from listingflow.sources.readers import Sources

DAY0 = dt.date(2026, 1, 5)


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=7 * (n - 1))


def make_sources(spark: SparkSession, adverts: list[dict], reviewed=(), additional=(), verdicts=(),
                 dates=(1, 2, 3, 4)) -> Sources:
    """``adverts``: dicts with code, date (1..n) and optional attributes; all made up for tests."""
    loads = [(f"ld{d}", "scrape", 0,
              dt.datetime.combine(day(d), dt.time(8, 0), tzinfo=dt.timezone.utc), "h1") for d in dates]
    pages = [(40, 1, 1, 40, 1, "Area", "alert", 0, 1, 40, True, f"ld{d}", f"pg{d}") for d in dates]
    rows = []
    for i, a in enumerate(adverts):
        r = dict.fromkeys(ADVERT_COLUMNS)
        r.update(property_code=a["code"], _dlt_parent_id=f"pg{a['date']}", _dlt_list_idx=i % 40,
                 _dlt_id=a.get("id", f"{a['code']}-{a['date']}"))
        r.update({k: v for k, v in a.items() if k in ADVERT_COLUMNS and k != "property_code"})
        rows.append(tuple(r[c] for c in ADVERT_COLUMNS))
    s = SOURCE_SCHEMAS
    return Sources(
        adverts=spark.createDataFrame(rows, s["adverts"]),
        result_pages=spark.createDataFrame(pages, s["result_pages"]),
        scrape_loads=spark.createDataFrame(loads, s["scrape_loads"]),
        additional_duplicates=spark.createDataFrame(
            [(c, g, "ad1", f"ad-{i}") for i, (c, g) in enumerate(additional)], s["additional_duplicates"]),
        upload_duplicates=spark.createDataFrame(
            [(c, g, "up1", f"up-{i}") for i, (c, g) in enumerate(reviewed)], s["upload_duplicates"]),
        upload_distinct=spark.createDataFrame(
            [(a, b, "vd1", f"vd-{i}") for i, (a, b) in enumerate(verdicts)], s["upload_distinct"]),
    )

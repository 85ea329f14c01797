"""Scalar functions. Each returns a Column built from Spark's own expressions,
so it stays inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.context import RunContext

EARTH_RADIUS_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_to_string(c) -> Column:
    """Advert codes and group ids compare as text ('10' < '9').

    Integers become their decimal text.
    """
    return _col(c).cast("string")


def key_to_string_typed(c, dtype: T.DataType) -> Column:
    """The same for a key of any type. Fractional ones go through ``long``, as Spark would print 33012345.0 as ``3.3012345E7``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return _col(c).cast("long").cast("string")
    return _col(c).cast("string")


def scrape_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def surrogate_key(a, b) -> Column:
    """Lower-case hex SHA-256 of ``a || '_' || b``; NULL when either part is NULL."""
    return F.sha2(F.concat(_col(a), F.lit("_"), _col(b)), 256)


def lookup_link(code, url_prefix: str) -> Column:
    """Link to an advert: the prefix, the code and a trailing slash."""
    return F.concat(F.lit(url_prefix), _col(code), F.lit("/"))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def default_if_null(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


AUDIT_NAMES = ("dbt_loaded_at_utc", "dbt_job_id")


def _sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def audit_expressions(ctx: RunContext) -> list[str]:
    """The two audit columns as SQL expressions: the zone-less load stamp and the job id.

    The stamp is a TIMESTAMP_NTZ literal, so no session time zone applies to it.
    """
    return [f"TIMESTAMP_NTZ {_sql_text(ctx.loaded_at.isoformat(sep=' '))} AS dbt_loaded_at_utc",
            f"CAST({_sql_text(ctx.job_id)} AS STRING) AS dbt_job_id"]


def audit_columns(ctx: RunContext) -> dict[str, Column]:
    return {name: F.expr(e.rsplit(" AS ", 1)[0])
            for name, e in zip(AUDIT_NAMES, audit_expressions(ctx))}


def stamp_audit(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Replace (or add) the two audit columns, placed last.

    Other columns are kept by ``*`` rather than listed one by one, so a wide
    table costs the same few planner calls as a narrow one.
    """
    present = [c for c in df.columns if c in AUDIT_NAMES]
    if present:
        df = df.drop(*present)
    return df.selectExpr("*", *audit_expressions(ctx))


def latitude_band_deg(radius_km: float) -> float:
    """Latitude span of ``radius_km``: points further apart in latitude are further apart on the sphere."""
    return math.degrees(radius_km / EARTH_RADIUS_KM)

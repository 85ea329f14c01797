"""Scalar column functions shared by the models; all are built-in Spark expressions."""

from listingflow.functions.scalar import (
    audit_columns,
    default_if_null,
    haversine_km,
    key_to_string,
    lookup_link,
    scrape_date,
    stamp_audit,
    surrogate_key,
)

__all__ = [
    "audit_columns", "default_if_null", "haversine_km", "key_to_string", "lookup_link",
    "scrape_date", "stamp_audit", "surrogate_key",
]

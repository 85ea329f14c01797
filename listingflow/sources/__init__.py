"""Readers for the raw scrape and review sources."""

from listingflow.sources.readers import (
    SOURCE_NAMES,
    Sources,
    read_source,
    read_sources,
    scan_additional_duplicates,
    scan_review_sources,
    scan_scrape_sources,
)

__all__ = [
    "SOURCE_NAMES", "Sources", "read_source", "read_sources", "scan_additional_duplicates",
    "scan_review_sources", "scan_scrape_sources",
]

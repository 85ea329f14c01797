"""listingflow: a Spark engine for repeated scrapes of property adverts.

It turns raw scrape loads into a dated snapshot table, tracks duplicate
adverts of the same home, builds the review queue of suspected duplicates,
and reports de-duplicated inventory and market flow. Every operator is a
pure function from DataFrames to a DataFrame, so Catalyst plans whole
pipelines at once; reading and publishing live in ``sources`` and ``plans``.
"""

from listingflow.context import RunContext

__all__ = ["RunContext"]

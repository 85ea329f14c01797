"""Run context shared by every model of one refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


DEFAULT_URL_PREFIX = "https://listings.example/"
# Context of the ready-made jobs in ``listingflow.jobs``: fixed, so that their
# results repeat exactly from run to run.
DEFAULT_JOB_ID = "listingflow-refresh"
DEFAULT_LOADED_AT = dt.datetime(2026, 5, 1, 0, 0, 0)


@dataclass(frozen=True)
class RunContext:
    """Identifies one refresh run.

    ``job_id`` and ``loaded_at`` are stamped on every published row as
    ``dbt_job_id`` and ``dbt_loaded_at_utc`` (a zone-less timestamp), so that
    repeating a run with the same context publishes identical tables.
    ``url_prefix`` is the front of the lookup link in the additions report.
    """

    job_id: str
    loaded_at: dt.datetime
    url_prefix: str = DEFAULT_URL_PREFIX
    radius_km: float = 1.0

    @staticmethod
    def now(job_id: str, url_prefix: str = DEFAULT_URL_PREFIX) -> "RunContext":
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return RunContext(job_id=job_id, loaded_at=stamp, url_prefix=url_prefix)


@dataclass
class ModelResult:
    """Outcome of building and publishing one model."""

    model: str
    status: str
    rows: int | None = None
    seconds: float = 0.0
    message: str | None = None
    path: str | None = None
    extra: dict = field(default_factory=dict)


def default_context() -> RunContext:
    return RunContext(job_id=DEFAULT_JOB_ID, loaded_at=DEFAULT_LOADED_AT)

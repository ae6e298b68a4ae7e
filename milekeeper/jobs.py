"""Discover the jobs that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milekeeper.models import queries as models
from milekeeper.plans.analytics import queries as analytics
from milekeeper.plans.cleaning import queries as cleaning
from milekeeper.plans.intake import queries as intake
from milekeeper.plans.loading import queries as loading
from milekeeper.plans.maintenance import queries as maintenance
from milekeeper.plans.quality import queries as quality
from milekeeper.plans.reports import queries as reports
from milekeeper.streaming import queries as streaming

_JOB_MODULES = (
    cleaning,
    quality,
    intake,
    loading,
    reports,
    analytics,
    maintenance,
    streaming,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. Each takes a session and data folder, plus `output` if it publishes."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of built-in queries by name. Each takes a SparkSession and an archive directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.loading import queries as loading
from assaylake.marts import queries as marts
from assaylake.models import queries as models
from assaylake.plans import queries as plans
from assaylake.quality import queries as quality
from assaylake.reports import queries as reports
from assaylake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, loading, streaming, marts, quality, reports, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitmart.analytics import queries as analytics
from visitmart.functions import queries as conversions
from visitmart.models import queries as models
from visitmart.plans import queries as plans
from visitmart.plans import steps
from visitmart.quality import queries as quality
from visitmart.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, models, streams, steps, conversions)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

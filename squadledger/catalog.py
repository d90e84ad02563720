"""Registry of jobs that take a SparkSession and an input table directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from squadledger.history import queries as history
from squadledger.models import queries as models
from squadledger.operators import queries as operators
from squadledger.plans import queries as plans
from squadledger.quality import queries as quality
from squadledger.reports import queries as reports
from squadledger.sketches import queries as sketches
from squadledger.sources import queries as sources
from squadledger.streaming import queries as streaming

_MODULES = (
    plans,
    sources,
    operators,
    quality,
    history,
    reports,
    streaming,
    sketches,
    models,
)


def get_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }

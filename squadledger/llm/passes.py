"""Split a large shuffle into passes so that only one pass's shuffle files are on disk at a time."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from squadledger.runtime.scratch import materialize_steps
from squadledger.runtime.session import session_defaults

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def split_into_ranges(count: int, passes: int) -> list[range]:
    """Split ``range(count)`` into at most ``passes`` non-empty ranges of nearly equal length."""
    chunks = (
        range(count * i // passes, count * (i + 1) // passes) for i in range(passes)
    )
    return [chunk for chunk in chunks if chunk]


def run_in_passes(
    spark: SparkSession, chunks: Iterable[range], compute: Callable[[range], DataFrame]
) -> DataFrame:
    """Run ``compute`` on each chunk sequentially and union the results.

    Each result is materialized to shared storage, and the pass's shuffle files and scratch tables
    are released before the next one starts. Losing an executor therefore affects only the current pass.
    """
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        results = [materialize_steps(partial(compute, chunk)).rows for chunk in chunks]
    return reduce(DataFrame.union, results)

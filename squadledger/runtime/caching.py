"""Scoped DataFrame caching for reuse across multiple actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from squadledger.runtime.session import session_defaults

# Let AQE coalesce cached partitions. Otherwise even a few rows cost one task per shuffle partition.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    with session_defaults(
        rows.sparkSession, {} if keep_partitioning else _ADAPTIVE_CACHE_SETTINGS
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

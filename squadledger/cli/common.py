"""Shared CLI helpers. Each command reads its inputs, runs one job and returns its metrics."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.operators.partitions import collect_report
from squadledger.plans.spec import PLAYER_LOAD
from squadledger.players import FEED_SCHEMA
from squadledger.sources.store import ParquetStore

Outcome = dict[str | None, object] | list[dict[str, object]]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed as ``FEED_SCHEMA``. Missing columns raise instead of being null-filled."""
    return spark.read.parquet(path).select(*FEED_SCHEMA.names).to(FEED_SCHEMA)


def open_store(spark: SparkSession, root: str) -> ParquetStore:
    """Open the roster store at ``root``, raising an error if its layout does not match."""
    store = ParquetStore(spark, root, PLAYER_LOAD.partition_column)
    store.check_layout()
    return store


def count_by_value(df: DataFrame, column_name: str) -> Outcome:
    """Return the row count for each value of a low-cardinality column."""
    return dict(collect_report(df.groupBy(column_name).count()))

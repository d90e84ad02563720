"""Streaming aggregations of the feed, kept in Spark's state store and published as live tables.

The state store counts each row exactly once. The tables receive totals rather than increments,
so micro-batch writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from squadledger.functions.columns import any_of
from squadledger.functions.money import is_unparseable, parse_money
from squadledger.functions.utc import MICROS_PER_SECOND, micros_since_midnight
from squadledger.history.versions import get_latest_feed_rows
from squadledger.operators.enrich import enrich
from squadledger.plans.prepare import clean
from squadledger.plans.spec import RERUNNABLE_PLAYER_LOAD
from squadledger.players import LATE_AFTER_SECONDS, MONEY_COLUMNS, PARSED_PLAYER_SCHEMA
from squadledger.runtime.session import session_defaults
from squadledger.streaming.live_table import LiveTable
from squadledger.streaming.runner import ROCKSDB_STATE_SETTINGS, StreamSettings, start


def live_roster(spark: SparkSession, root: str) -> LiveTable:
    """Return the table maintained by :func:`start_player_upsert`, with one row per player."""
    extra_fields = StructType.fromDDL(
        "continent string, snapshot_date date, received_at timestamp, rows_seen bigint"
    )
    return LiveTable(
        spark, root, StructType([*PARSED_PLAYER_SCHEMA, *extra_fields]), ["player_id"]
    )


def start_player_upsert(
    feed: DataFrame, mapping: DataFrame, roster: LiveTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each player's latest row and row count. A late row never overwrites a newer one."""
    latest_df = get_latest_feed_rows(feed, rows_seen=F.count("*"))
    with session_defaults(feed.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start(
            clean(latest_df, mapping, RERUNNABLE_PLAYER_LOAD), roster.update, settings
        )


def live_arrivals(spark: SparkSession, root: str) -> LiveTable:
    """Return the table of hourly counts maintained by :func:`start_arrival_counts`."""
    schema = StructType.fromDDL(
        "window_start timestamp, continent string, row_count bigint, late_rows bigint, "
        "bad_money_rows bigint, total_value double"
    )
    return LiveTable(spark, root, schema, ["window_start", "continent"])


def count_arrivals(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Volume, late rows, unreadable money and value per UTC hour of arrival and continent."""
    delay_micros = micros_since_midnight(F.col("received_at"), F.col("snapshot_date"))
    has_unparseable_amount = any_of(
        is_unparseable(F.col(name)) for name in MONEY_COLUMNS
    )
    enriched_df = enrich(feed, mapping, "nationality", "continent")
    counts_df = enriched_df.groupBy(F.window("received_at", "1 hour"), "continent").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
            "late_rows"
        ),
        F.count_if(has_unparseable_amount).alias("bad_money_rows"),
        F.sum(parse_money(F.col("market_value"))).alias("total_value"),
    )
    return counts_df.select(
        F.col("window.start").alias("window_start"), *counts_df.columns[1:]
    )


def start_arrival_counts(
    feed: DataFrame, mapping: DataFrame, arrivals: LiveTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the results of :func:`count_arrivals`. State is a small row per hour and continent."""
    return start(count_arrivals(feed, mapping), arrivals.update, settings)

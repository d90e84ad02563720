"""Commands that run Structured Streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from squadledger.cli.common import Outcome
from squadledger.players import PLAYER_COLUMNS
from squadledger.sources.lookups import read_mapping
from squadledger.streaming import aggregates, appends, club_changes
from squadledger.streaming.runner import StreamSettings, read_feed_stream


def stream_csv(
    spark: SparkSession,
    *,
    source: str,
    mapping: str,
    target: str,
    refused: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Ingest and clean roster CSV files as they arrive in a landing directory."""
    settings = StreamSettings(checkpoint, interval)
    lookup = read_mapping(spark, mapping)
    return _await_query(
        appends.start_csv_ingest(source, lookup, target, refused, settings)
    )


def stream_load(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Append each player version to the store when it first appears in the feed stream."""
    settings = StreamSettings(checkpoint, interval)
    lookup = read_mapping(spark, mapping)
    feed_df = read_feed_stream(spark, feed, settings).select(*PLAYER_COLUMNS)
    return _await_query(
        appends.start_incremental_load(feed_df, lookup, target, settings)
    )


def stream_distinct(
    spark: SparkSession,
    *,
    feed: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Deduplicate the feed stream, dropping redelivered and repeated rows."""
    settings = StreamSettings(checkpoint, interval)
    feed_df = read_feed_stream(spark, feed, settings)
    return _await_query(appends.start_deduplication(feed_df, target, settings))


def stream_roster(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Maintain a live table with the latest record for each player."""
    settings = StreamSettings(checkpoint, interval)
    lookup = read_mapping(spark, mapping)
    feed_df = read_feed_stream(spark, feed, settings)
    roster_table = aggregates.live_roster(spark, target)
    return _await_query(
        aggregates.start_player_upsert(feed_df, lookup, roster_table, settings)
    )


def stream_arrivals(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Maintain a live table of row counts by arrival hour and continent."""
    settings = StreamSettings(checkpoint, interval)
    lookup = read_mapping(spark, mapping)
    feed_df = read_feed_stream(spark, feed, settings)
    arrivals_table = aggregates.live_arrivals(spark, target)
    return _await_query(
        aggregates.start_arrival_counts(feed_df, lookup, arrivals_table, settings)
    )


def stream_transfers(
    spark: SparkSession,
    *,
    feed: str,
    target: str,
    sightings: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Maintain a live table of club changes, correcting it for late-arriving data."""
    settings = StreamSettings(checkpoint, interval)
    feed_df = read_feed_stream(spark, feed, settings)
    changes_table = club_changes.live_club_changes(spark, target)
    return _await_query(
        club_changes.start_club_changes(feed_df, changes_table, sightings, settings)
    )


COMMANDS = (
    stream_csv,
    stream_load,
    stream_distinct,
    stream_roster,
    stream_arrivals,
    stream_transfers,
)


def _await_query(query: StreamingQuery) -> Outcome:
    query.awaitTermination()
    return {"last_batch": query.lastProgress.batchId if query.lastProgress else None}

"""Queries that run each streaming job to completion on the input tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.plans.working_copies import (
    restore_delivery,
    new_location,
    create_store_from_rows,
)
from squadledger.players import PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.sources.tables import Tables
from squadledger.streaming.aggregates import (
    live_arrivals,
    live_roster,
    start_arrival_counts,
    start_player_upsert,
)
from squadledger.streaming.appends import (
    STREAM_FILE_PREFIX,
    read_deduplicated,
    read_ingested,
    start_csv_ingest,
    start_deduplication,
    start_incremental_load,
)
from squadledger.streaming.club_changes import live_club_changes, start_club_changes
from squadledger.streaming.runner import StreamSettings, read_feed_stream


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV files that have the standard header and return their cleaned rows."""
    tables = Tables(spark, sf_dir)
    landing_dir = restore_delivery(tables.csv_lines)
    root = new_location(spark, "rows")
    rejected_root = new_location(spark, "refused")
    settings = StreamSettings(new_location(spark, "checkpoint"))
    start_csv_ingest(
        landing_dir, tables.mapping, root, rejected_root, settings
    ).awaitTermination()
    return read_ingested(spark, root)


def stream_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new versions that a streaming load of the feed appends to the store."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    feed, settings = _feed_stream(tables)
    players_df = feed.select(*PLAYER_COLUMNS)
    start_incremental_load(
        players_df, tables.mapping, store.root, settings
    ).awaitTermination()
    stored_df = store.read(STORE_SCHEMA, file_name_as="file")
    return stored_df.filter(F.col("file").startswith(STREAM_FILE_PREFIX)).drop("file")


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed with resent and repeated rows deduplicated within each snapshot."""
    feed, settings = _feed_stream(Tables(spark, sf_dir))
    root = new_location(spark, "rows")
    start_deduplication(feed, root, settings).awaitTermination()
    return read_deduplicated(spark, root)


def stream_player_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live roster, with each player's latest feed row and row count."""
    tables = Tables(spark, sf_dir)
    feed, settings = _feed_stream(tables)
    roster = live_roster(spark, new_location(spark, "roster"))
    start_player_upsert(feed, tables.mapping, roster, settings).awaitTermination()
    return roster.read()


def stream_arrival_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Volume, late rows and unreadable money per hour of arrival and continent."""
    tables = Tables(spark, sf_dir)
    feed, settings = _feed_stream(tables)
    arrivals = live_arrivals(spark, new_location(spark, "arrivals"))
    start_arrival_counts(feed, tables.mapping, arrivals, settings).awaitTermination()
    return arrivals.read()


def stream_club_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final club changes after processing all rows, including late arrivals."""
    feed, settings = _feed_stream(Tables(spark, sf_dir))
    changes = live_club_changes(spark, new_location(spark, "changes"))
    start_club_changes(
        feed, changes, new_location(spark, "sightings"), settings
    ).awaitTermination()
    return changes.read()


def _feed_stream(tables: Tables) -> tuple[DataFrame, StreamSettings]:
    settings = StreamSettings(new_location(tables.spark, "checkpoint"))
    return (
        read_feed_stream(tables.spark, tables.glob("player_feed"), settings),
        settings,
    )

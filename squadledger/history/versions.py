"""Deduplicate player records by recency, excluding rows with a null player ID."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadledger.operators.clean import normalize_money
from squadledger.operators.latest import max_row_per_key
from squadledger.operators.ordering import build_calendar
from squadledger.players import MONEY_COLUMNS


def filter_with_player_id(df: DataFrame) -> DataFrame:
    """Return rows with a non-null player ID."""
    return df.filter(F.col("player_id").isNotNull())


def get_latest_stored_rows(stored: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each player's latest stored row across all continent partitions."""
    return max_row_per_key(
        filter_with_player_id(stored), ["player_id"], ["updated_at"], **aggregates
    )


def get_current_roster(stored: DataFrame) -> DataFrame:
    """Return each player's latest stored row, with their row count and first load timestamp."""
    first_stored_at = F.min("updated_at")
    return get_latest_stored_rows(
        stored, stored_rows=F.count("*"), first_stored_at=first_stored_at
    )


def get_latest_feed_rows(feed: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each player's last received raw row from the latest snapshot containing them."""
    order_columns = ["snapshot_date", "received_at"]
    return max_row_per_key(
        filter_with_player_id(feed), ["player_id"], order_columns, **aggregates
    )


def get_snapshot_rows(feed: DataFrame) -> DataFrame:
    """Keep the last received row per player and snapshot, then parse the money columns."""
    deduplicated = max_row_per_key(
        filter_with_player_id(feed), ["player_id", "snapshot_date"], ["received_at"]
    )
    return normalize_money(deduplicated, MONEY_COLUMNS)


def player_timeline_window() -> WindowSpec:
    """Return a window partitioned by player and ordered by snapshot date.

    Assumes at most one row per player and snapshot, as returned by :func:`get_snapshot_rows`.
    """
    return Window.partitionBy("player_id").orderBy("snapshot_date")


def with_neighbouring_snapshots(df: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the feed's ``previous_snapshot`` and ``next_snapshot`` dates; null at either end."""
    calendar = build_calendar(feed.select("snapshot_date").distinct()).select(
        "snapshot_date",
        F.col("previous.snapshot_date").alias("previous_snapshot"),
        F.col("next.snapshot_date").alias("next_snapshot"),
    )
    return df.join(calendar, "snapshot_date")

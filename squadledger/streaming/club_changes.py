"""Streaming detection of club changes, with corrections for late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from squadledger.functions.columns import is_distinct_from
from squadledger.history.versions import filter_with_player_id, player_timeline_window
from squadledger.runtime.caching import cached
from squadledger.streaming.live_table import LiveTable
from squadledger.streaming.runner import StreamSettings, start

_KEY = ("player_id", "snapshot_date")

# Tie-breakers for a player's rows within a snapshot. Further columns cannot affect the club.
_ORDER_COLUMNS = ("received_at", "player_name", "age", "nationality", "score", "club")


def live_club_changes(spark: SparkSession, root: str) -> LiveTable:
    """Return the table of club changes maintained by :func:`start_club_changes`."""
    schema = StructType.fromDDL(
        "player_id bigint, snapshot_date date, previous_date date, from_club string, to_club string"
    )
    return LiveTable(spark, root, schema, _KEY)


def start_club_changes(
    feed: DataFrame, changes: LiveTable, state_root: str, settings: StreamSettings
) -> StreamingQuery:
    """Keep ``changes`` in sync with the club changes in all rows received so far.

    A state table at ``state_root`` holds the latest row per player and snapshot, sorted so that
    a small batch skips most other players. The affected timelines are computed with and without
    the batch, and only the differences are written: a change can be inserted, updated or
    retracted. The state table is updated last, so a replayed batch misses no changes.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy(*_KEY).agg(
            F.max(F.struct(*_ORDER_COLUMNS)).alias("sighting")
        )
        state_table = LiveTable(
            batch_df.sparkSession,
            state_root,
            latest_df.schema,
            _KEY,
            lookup_by="player_id",
        )
        with cached(latest_df) as incoming_df:
            existing_df = state_table.versions_of(incoming_df).withColumn(
                "known", F.col("sighting")
            )
            grouped = existing_df.unionByName(
                incoming_df, allowMissingColumns=True
            ).groupBy(*_KEY)
            merged_df = grouped.agg(
                F.max("known").alias("known"), F.max("sighting").alias("sighting")
            )
            with cached(merged_df):
                changes.update(
                    _compute_change_updates(merged_df),
                    batch_id,
                    removed=F.col("to_club").isNull(),
                )
                state_table.update(
                    merged_df.filter(
                        is_distinct_from(F.col("known"), F.col("sighting"))
                    ),
                    batch_id,
                )

    return start(
        filter_with_player_id(feed).select(*_KEY, *_ORDER_COLUMNS),
        write_batch,
        settings,
    )


def _compute_change_updates(merged_df: DataFrame) -> DataFrame:
    """Return the club changes a batch inserts, updates or retracts. Retractions have null clubs."""
    comparison_df = merged_df.select(
        *_KEY,
        _detect_club_change(F.col("known.club")).alias("before"),
        _detect_club_change(F.col("sighting.club")).alias("after"),
    )
    return comparison_df.filter(
        is_distinct_from(F.col("before"), F.col("after"))
    ).select(*_KEY, "after.*")


def _detect_club_change(club: Column) -> Column:
    """Return the change from the player's last non-null club to this snapshot's, or null."""
    preceding_window = player_timeline_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_club = F.last(club, ignorenulls=True).over(preceding_window)
    prev_date = F.max(F.when(club.isNotNull(), F.col("snapshot_date"))).over(
        preceding_window
    )
    change = F.struct(
        prev_date.alias("previous_date"),
        prev_club.alias("from_club"),
        club.alias("to_club"),
    )
    return F.when(prev_club != club, change)

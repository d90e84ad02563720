"""Derive player versions, changes, reversions and club moves from successive full snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import is_distinct_from, concat_matching_labels
from squadledger.history.versions import (
    player_timeline_window,
    get_snapshot_rows,
    with_neighbouring_snapshots,
)
from squadledger.players import PLAYER_ATTRIBUTES, PLAYER_COLUMNS


def build_version_history(feed: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with a player present and unchanged into one SCD Type 2 row.

    A version is valid from its first snapshot until the snapshot after its last, and ``valid_to``
    is null while it is open. Absence closes a version, and reverting to old values opens a new one.
    """
    attributes = F.struct(*PLAYER_ATTRIBUTES)
    is_unchanged = (
        F.lag(attributes).over(player_timeline_window()).eqNullSafe(attributes)
    )
    is_same_version = _was_in_previous_snapshot() & is_unchanged
    return (
        with_neighbouring_snapshots(get_snapshot_rows(feed), feed)
        .withColumn("starts_version", ~is_same_version)
        .withColumn(
            "version_no",
            F.count_if("starts_version").over(player_timeline_window()).cast("int"),
        )
        .groupBy(*PLAYER_COLUMNS, "version_no")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_snapshot", "snapshot_date").alias("valid_to"),
        )
    )


def build_change_log(feed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    previous_attrs = F.lag(F.struct(*PLAYER_ATTRIBUTES)).over(player_timeline_window())
    snapshot_rows = with_neighbouring_snapshots(
        get_snapshot_rows(feed), feed
    ).withColumns(
        {
            "before": F.when(_was_in_previous_snapshot(), previous_attrs),
            "leaves": is_missing_from_next_snapshot(),
        }
    )
    changed_columns = concat_matching_labels(
        {
            name: is_distinct_from(F.col("before")[name], F.col(name))
            for name in PLAYER_ATTRIBUTES
        }
    )
    was_present = F.col("before").isNotNull()
    change_type = F.when(was_present & (changed_columns != ""), "update").when(
        ~was_present & F.col("previous_snapshot").isNotNull(), "insert"
    )
    upsert_event = _build_change_struct(
        "snapshot_date",
        change_type,
        F.when(was_present, changed_columns),
        old_value=F.col("before.market_value"),
        new_value=F.col("market_value"),
    )
    delete_event = _build_change_struct(
        "next_snapshot",
        F.when(F.col("leaves"), "delete"),
        old_value=F.col("market_value"),
    )
    changes = snapshot_rows.select(F.inline(F.array(upsert_event, delete_event)))
    return changes.filter(F.col("change_type").isNotNull())


def find_reversions(feed: DataFrame) -> DataFrame:
    """Find snapshots in which a player reverts to an earlier version, ignoring ``club``.

    A load appends nothing for a reversion, so the player's latest stored row becomes stale.
    ``first_seen`` and ``last_seen`` are the first and last earlier snapshots with that version.
    """
    version_columns = [name for name in PLAYER_COLUMNS if name != "club"]
    version_window = Window.partitionBy(*version_columns).orderBy("snapshot_date")
    previous_date = F.lag("snapshot_date").over(player_timeline_window())
    snapshot_rows = get_snapshot_rows(feed).withColumn("previous", previous_date)
    occurrences = snapshot_rows.withColumns(
        {
            "first_seen": F.min("snapshot_date").over(version_window),
            "last_seen": F.lag("snapshot_date").over(version_window),
        }
    )
    reversions = occurrences.filter(F.col("last_seen") < F.col("previous"))
    return reversions.select("player_id", "snapshot_date", "first_seen", "last_seen")


def forward_fill(feed: DataFrame) -> DataFrame:
    """Return one row per player and snapshot, forward-filling missing and unparseable values.

    Nulls take the player's last non-null value, if any, so they are not mistaken for a new
    version. ``filled_columns`` lists the columns filled. ``club`` is skipped, as null may be valid.
    """
    last_non_null = {
        name: F.last(name, ignorenulls=True).over(player_timeline_window())
        for name in PLAYER_ATTRIBUTES
        if name != "club"
    }
    filled_flags = {
        name: is_distinct_from(F.col(name), value)
        for name, value in last_non_null.items()
    }
    return get_snapshot_rows(feed).select(
        *(last_non_null.get(name, F.col(name)).alias(name) for name in PLAYER_COLUMNS),
        "snapshot_date",
        concat_matching_labels(filled_flags).alias("filled_columns"),
    )


def find_club_moves(feed: DataFrame) -> DataFrame:
    """Find moves between a player's successive non-null clubs, with the post-move market value."""
    memberships = get_snapshot_rows(feed).filter(F.col("club").isNotNull())
    moves = memberships.select(
        "player_id",
        "snapshot_date",
        F.lag("snapshot_date").over(player_timeline_window()).alias("previous_date"),
        F.lag("club").over(player_timeline_window()).alias("from_club"),
        F.col("club").alias("to_club"),
        "market_value",
    )
    return moves.filter(F.col("from_club") != F.col("to_club"))


def is_missing_from_next_snapshot() -> Column:
    """Check whether a next snapshot exists and the player is missing from it."""
    return is_distinct_from(
        F.lead("snapshot_date").over(player_timeline_window()), F.col("next_snapshot")
    )


def _was_in_previous_snapshot() -> Column:
    return (
        F.lag("next_snapshot")
        .over(player_timeline_window())
        .eqNullSafe(F.col("snapshot_date"))
    )


def _build_change_struct(
    date_column: str,
    change_type: Column,
    changed_columns: Column | None = None,
    old_value: Column | None = None,
    new_value: Column | None = None,
) -> Column:
    return F.struct(
        F.col(date_column).alias("snapshot_date"),
        "player_id",
        change_type.alias("change_type"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
        F.lit(old_value).cast("double").alias("old_value"),
        F.lit(new_value).cast("double").alias("new_value"),
    )

"""Tests for incrementally updating the history table, one snapshot at a time."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from squadledger.history.history_table import (
    update_history,
    read_history,
    rebuild_history,
)
from squadledger.history.timelines import build_version_history
from squadledger.sources.tables import Tables
from tests.awkward_tables import SNAPSHOTS
from tests.helpers import row_multiset, data_files, feed, stopping_before, unreadable


def test_incremental_updates_with_late_data_match_full_rebuild(
    spark, awkward_dir, root
):
    feed_df = Tables(spark, awkward_dir).feed
    for snapshot_date in SNAPSHOTS[:-1]:
        update_history(feed_df.filter(F.col("snapshot_date") == snapshot_date), root)
    closed_files = data_files(f"{root}/valid_to={SNAPSHOTS[1]}")
    latest_df = feed_df.filter(F.col("snapshot_date") == SNAPSHOTS[-1])
    update_history(
        latest_df.filter(F.datediff("received_at", "snapshot_date") < 3), root
    )
    update_history(latest_df, root)
    assert row_multiset(read_history(spark, root)) == row_multiset(
        build_version_history(feed_df)
    )
    assert (
        closed_files and data_files(f"{root}/valid_to={SNAPSHOTS[1]}") == closed_files
    )


def test_update_rejects_older_or_multiple_snapshots(spark, root):
    two_snapshots_df = feed(spark, {}, {"snapshot_date": date(2025, 2, 1)})
    rebuild_history(two_snapshots_df, root)
    with pytest.raises(ValueError, match="already reaches beyond"):
        update_history(feed(spark, {"score": 1}), root)
    with pytest.raises(ValueError, match="one snapshot"):
        update_history(two_snapshots_df, root)


def make_row_for_month(month: int, **overrides: object) -> dict:
    return {"snapshot_date": date(2025, month, 1), **overrides}


@pytest.mark.parametrize("state", ["staged", "swapped", "added"])
def test_interrupted_update_must_be_retried_before_next_snapshot(spark, root, state):
    jan_df, feb_df, mar_df = (
        feed(spark, make_row_for_month(month, score=month)) for month in (1, 2, 3)
    )
    update_history(jan_df, root)
    with stopping_before(state):
        update_history(feb_df, root)
    with pytest.raises(ValueError, match="was stopped"):
        update_history(mar_df, root)
    update_history(feb_df, root)
    update_history(mar_df, root)
    assert set(row_multiset(read_history(spark, root), "score", "version_no")) == {
        (1, 1),
        (2, 2),
        (3, 3),
    }


def test_returning_player_gets_next_version_without_reading_closed_versions(
    spark, root
):
    initial_df = feed(
        spark,
        make_row_for_month(1),
        make_row_for_month(2, score=81),
        make_row_for_month(3, player_id=2),
    )
    rebuild_history(initial_df, root)
    with unreadable(f"{root}/valid_to=2025-02-01"), unreadable(
        f"{root}/valid_to=2025-03-01"
    ):
        update_history(feed(spark, make_row_for_month(4)), root)
    assert row_multiset(
        read_history(spark, root).filter("player_id = 1"), "version_no"
    ) == {1: 1, 2: 1, 3: 1}

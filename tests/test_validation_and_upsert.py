"""Tests for validated loads, quarantine replay and player upserts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from squadledger.plans.upsert import upsert_players
from squadledger.plans.validation import (
    InvalidMoneyError,
    load_validated,
    replay_quarantine,
)
from squadledger.sources.store import StoreMismatchError
from tests.helpers import (
    row_multiset,
    data_files,
    day,
    feed,
    mapping,
    stopping_appends,
    stored,
)

ROWS = [
    {"player_id": 1, "salary": None, "nationality": None},
    {"player_id": 2, "market_value": "€1.5m", "age": None},
    {"player_id": 2, "market_value": "€1.5m", "age": None},
    {"player_id": 3, "market_value": "", "salary": "$5K", "nationality": "Atlantis"},
    {"player_id": 4, "nationality": "Atlantis"},
]


@pytest.fixture
def quarantine(tmp_path) -> str:
    return str(tmp_path / "quarantine")


def test_rows_are_loaded_or_quarantined_exactly_once_after_restart(
    spark, root, quarantine
):
    with stopping_appends("true"):
        load_validated(feed(spark, *ROWS), mapping(spark), root, quarantine)
    report = load_validated(feed(spark, *ROWS), mapping(spark), root, quarantine)
    assert report.counts() == {"read": 5, "quarantined": 4, "appended": 1}
    assert row_multiset(spark.read.parquet(root), "player_id") == {1: 1}
    assert row_multiset(spark.read.parquet(quarantine), "player_id", "reasons") == {
        (2, "bad_value"): 2,
        (3, "bad_value,bad_salary,null_continent"): 1,
        (4, "null_continent"): 1,
    }


def test_strict_mode_fails_only_on_invalid_money_and_before_writing(
    spark, root, quarantine, tmp_path
):
    with pytest.raises(InvalidMoneyError):
        load_validated(
            feed(spark, *ROWS), mapping(spark), root, quarantine, strict=True
        )
    assert list(tmp_path.iterdir()) == []
    valid_money_df = feed(spark, ROWS[0], ROWS[-1])
    report = load_validated(
        valid_money_df, mapping(spark), root, quarantine, strict=True
    )
    assert report.counts() == {"read": 2, "quarantined": 1, "appended": 1}


def test_quarantine_replay_loads_newly_valid_rows_without_duplicates(spark, root):
    quarantined_df = feed(spark, *ROWS[1:])
    first_replay = replay_quarantine(quarantined_df, mapping(spark), root)
    assert row_multiset(first_replay.appended_rows, "player_id", "market_value") == {
        (2, 1.5e6): 1
    }
    second_replay = replay_quarantine(
        quarantined_df, mapping(spark, Atlantis="Ocean"), root
    )
    assert row_multiset(second_replay.appended_rows, "player_id", "continent") == {
        (4, "Ocean"): 1
    }


def test_upsert_moves_players_and_rewrites_only_changed_partitions(spark, store, root):
    other_players = [
        {"player_id": 2, "continent": "Former"},
        {"player_id": 3, "continent": "Far"},
    ]
    store.append(stored(spark, {}, *other_players))
    unaffected_files = data_files(f"{root}/continent=Far")
    late_row = {"score": 1, "snapshot_date": date(2024, 1, 1), "received_at": day(9)}
    new_player = {"player_id": 4, "nationality": "Atlantis"}
    feed_df = feed(
        spark, {}, late_row, {"player_id": 2}, new_player, {"player_id": None}
    )

    actions_df = upsert_players(store, feed_df, mapping(spark), day(2))
    assert dict(actions_df.collect()) == {
        1: "unchanged",
        2: "updated",
        3: "kept",
        4: "inserted",
    }
    assert row_multiset(
        store.read(), "player_id", "continent", "updated_at"
    ) == dict.fromkeys(
        [
            (1, "Europe", day(1)),
            (2, "Europe", day(2)),
            (3, "Far", day(1)),
            (4, None, day(2)),
        ],
        1,
    )
    assert data_files(f"{root}/continent=Far") == unaffected_files

    files_after_upsert = data_files(root)
    upsert_players(store, feed_df, mapping(spark), day(3))
    assert data_files(root) == files_after_upsert


@pytest.mark.parametrize("holds", ["history", "other_columns"])
def test_upsert_rejects_incompatible_store(spark, store, holds):
    history_df = stored(spark, {}, {"score": 81})
    store.append(
        history_df
        if holds == "history"
        else stored(spark, {}).withColumn("caps", F.lit(3))
    )
    files_before = data_files(store.root)
    with pytest.raises(StoreMismatchError):
        upsert_players(store, feed(spark, {"score": 82}), mapping(spark))
    assert data_files(store.root) == files_before

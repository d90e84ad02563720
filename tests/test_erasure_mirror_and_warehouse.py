"""Tests for player erasure, store mirroring and warehouse publishing, including restarts."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squadledger.history.warehouse import Warehouse
from squadledger.plans.erasure import erase_players
from squadledger.plans.mirror import sync_mirror
from squadledger.sources.store import ParquetStore, StoreMismatchError
from tests.helpers import (
    row_multiset,
    data_files,
    feed,
    make_df,
    mapping,
    stopping_before,
    stored,
)


def read_parquet_column(directory: str | Path, column: str) -> list:
    """Read a column from every Parquet file under a directory, including hidden files."""
    tables = (
        pq.ParquetFile(path).read([column])
        for path in Path(directory).rglob("*.parquet")
    )
    return [value for table in tables for value in table[column].to_pylist()]


def test_restarted_erasure_completes_and_preserves_receipt(spark, store, tmp_path):
    archive = ParquetStore(spark, str(tmp_path / "archive"), "run")
    store.append(
        stored(spark, {}, {}, {"player_id": None}, {"player_id": 2, "continent": "Far"})
    )
    archive.append(stored(spark, {}).withColumn("run", F.lit("first")))
    unaffected_files = data_files(f"{store.root}/continent=Far")

    def run_erasure() -> dict:
        requests_df = make_df(spark, "player_id bigint", [(1,), (1,), (None,), (7,)])
        receipt_df = erase_players(
            {"store": store, "archive": archive}, requests_df, f"{tmp_path}/done"
        )
        return {
            (player_id, table): count
            for player_id, table, count in receipt_df.collect()
        }

    with stopping_before("swapped"):
        run_erasure()
    assert run_erasure() == {
        (1, "store"): 2,
        (1, "archive"): 1,
        (7, "store"): 0,
        (7, "archive"): 0,
    }
    assert row_multiset(store.read(), "player_id") == {None: 1, 2: 1}
    for table in (store, archive):
        assert 1 not in read_parquet_column(table.root, "player_id")
    assert data_files(f"{store.root}/continent=Far") == unaffected_files
    assert set(run_erasure().values()) == {0}


def test_mirror_syncs_store_to_remote_file_system(spark, store, remote_root, tmp_path):
    store.append(
        stored(spark, {}, {"continent": "Same"}, {"continent": "Gone", "age": None})
    )
    sync_mirror(store, remote_root)
    unaffected_files = data_files(tmp_path / "remote/continent_folder=Same")
    store.replace(stored(spark, {}, {}, {}), ["Europe", "Gone"])
    with stopping_before("staged"):
        sync_mirror(store, remote_root)
    changes = row_multiset(sync_mirror(store, remote_root))
    assert set(changes) == {("Europe", 2, 0), ("Same", 0, 0), ("Gone", 0, 1)}
    assert (
        read_parquet_column(tmp_path / "remote/continent_folder=Gone", "continent")
        == []
    )
    partition_df = spark.read.parquet(f"{remote_root}/continent_folder=Europe")
    assert row_multiset(partition_df, "continent") == {"Europe": 3}
    assert (
        unaffected_files
        and data_files(tmp_path / "remote/continent_folder=Same") == unaffected_files
    )
    assert set(
        row_multiset(sync_mirror(store, remote_root), "rows_added", "rows_removed")
    ) == {(0, 0)}


def test_mirror_raises_on_mismatch_after_sync(spark, store, tmp_path, monkeypatch):
    store.append(stored(spark, {}))
    monkeypatch.setattr(ParquetStore, "replace", lambda *_: None)
    with pytest.raises(StoreMismatchError, match="still differs"):
        sync_mirror(store, str(tmp_path / "mirror"))


def test_initial_mirror_sync_counts_and_writes_without_shuffling_rows(
    spark, store, tmp_path, written_plans
):
    store.append(stored(spark, {}, {}, {"continent": None}))
    written_plans.clear()
    changes_df = sync_mirror(store, str(tmp_path / "mirror"))
    assert set(row_multiset(changes_df)) == {("Europe", 2, 0), (None, 1, 0)}
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)#\d+, \d+\)", "\n".join(written_plans)
    )
    assert shuffle_keys == ["continent"]


def test_mirror_distinguishes_new_and_changed_partitions(spark, store, tmp_path):
    store.append(stored(spark, {}, {"club": None}, {"continent": None}))
    sync_mirror(store, str(tmp_path / "mirror"))
    replacement_df = stored(spark, {}, {"club": ""}, *[{"continent": "A/B"}] * 2)
    store.replace(replacement_df, ["Europe", "A/B"])
    changes_df = sync_mirror(store, str(tmp_path / "mirror"))
    assert set(row_multiset(changes_df)) == {
        ("Europe", 1, 1),
        ("A/B", 2, 0),
        (None, 0, 0),
    }


def test_warehouse_surrogate_keys_are_unique_and_stable(spark, root):
    warehouse = Warehouse(spark, root)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)

    def make_snapshot(day: date, *clubs: str | None):
        rows = (
            {"snapshot_date": day, "club": club, "nationality": club} for club in clubs
        )
        return feed(spark, *(row | {"player_id": i} for i, row in enumerate(rows)))

    warehouse.publish(make_snapshot(january, "M", None, "Z"), mapping(spark))
    initial_keys = set(row_multiset(warehouse.read(), "club", "club_key"))
    fact_files = data_files(f"{root}/facts")
    late_df = make_snapshot(december, "A", "", "M", "M")
    with stopping_before("swapped"):
        warehouse.publish(late_df, mapping(spark))
    assert warehouse.publish(late_df, mapping(spark)) == {"2024-12-01": 4}
    published_df = warehouse.read()
    members = set(row_multiset(published_df, "club", "club_key", "country_key"))
    assert (
        [len(set(values)) for values in zip(*members)] == [len(members)] * 3 == [5] * 3
    )
    assert initial_keys < set(row_multiset(published_df, "club", "club_key"))
    assert fact_files.items() < data_files(f"{root}/facts").items()
    assert {("M", december), (None, january)} < set(
        row_multiset(published_df, "club", "club_first_seen")
    )
    rows_before = row_multiset(published_df)
    warehouse.publish(late_df, mapping(spark))
    assert row_multiset(warehouse.read()) == rows_before

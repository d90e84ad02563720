"""Verify that streaming results match batch results regardless of batching or restarts.

The feed arrives in three files of shuffled rows, so most rows are late. The second micro-batch
fails after writing its output and is replayed when the query restarts.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadledger.players import CSV_HEADER, PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.sources.csv_archive import restore_files
from squadledger.sources.store import ParquetStore
from squadledger.sources.tables import Tables
from squadledger.streaming import aggregates, appends, club_changes, duckdb_sql
from squadledger.streaming.live_table import MAX_SEARCHED_VALUES, LiveTable
from squadledger.streaming.runner import StreamSettings, read_feed_stream
from tests.compare import assert_matches_sql
from tests.helpers import (
    row_multiset,
    data_files,
    day,
    write_csv_files,
    fail,
    feed,
    make_df,
    mapping,
    rows_scanned,
    stopping_appends,
    stored,
    unreadable,
)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(spark, tables, landing, settings) -> Callable:
    def run_stream(start_query: Callable) -> None:
        feed_table = pq.read_table(tables.path("player_feed"))
        for batch_index, batch in enumerate(
            feed_table.to_batches(len(feed_table) // 3 + 1)
        ):
            pq.write_table(
                feed_table.from_batches([batch]), landing / f"{batch_index}.parquet"
            )
            stream_df = read_feed_stream(spark, str(landing), settings)
            if batch_index == 1:
                with stopping_appends("xxhash64(*) < 0", StreamingQueryException):
                    start_query(stream_df).awaitTermination()
            else:
                start_query(stream_df).awaitTermination()

    return run_stream


def test_incremental_load(tables, store, root, settings, run_with_a_stop):
    store.append(tables.stored)
    files_before = data_files(root)
    run_with_a_stop(
        lambda df: appends.start_incremental_load(
            df.select(*PLAYER_COLUMNS), tables.mapping, root, settings
        )
    )
    appended_df = (
        store.read(STORE_SCHEMA).exceptAll(tables.stored).drop("club", "updated_at")
    )
    assert_matches_sql(appended_df, duckdb_sql.NEW_VERSIONS_SQL, tables.folder)
    assert files_before.items() < data_files(root).items()


def test_deduplication(spark, tables, root, settings, run_with_a_stop):
    run_with_a_stop(lambda df: appends.start_deduplication(df, root, settings))
    deduplicated_df = appends.read_deduplicated(spark, root).drop("received_at")
    assert_matches_sql(
        deduplicated_df, duckdb_sql.DISTINCT_SNAPSHOT_ROWS_SQL, tables.folder
    )


def test_deduplication_reuses_lookup_hashes_for_index_updates(
    spark, root, landing, settings, written_plans
):
    edge_cases = [
        {},
        {"club": ""},
        {"club": None},
        {"salary": "NaN"},
        dict.fromkeys(PLAYER_COLUMNS),
    ]
    new_rows = [{"snapshot_date": date(2025, 2, 1)}, {"snapshot_date": None}]
    for batch_index, batch in enumerate(
        [[], edge_cases * 2, [], (edge_cases + new_rows) * 2, new_rows]
    ):
        pq.write_table(feed(spark, *batch).toArrow(), landing / str(batch_index))
        stream_df = read_feed_stream(spark, str(landing), settings)
        appends.start_deduplication(stream_df, root, settings).awaitTermination()
    deduplicated_df = spark.read.parquet(root)
    columns = ("player_id", "club", "snapshot_date")
    assert row_multiset(deduplicated_df, *columns) == row_multiset(
        feed(spark, *edge_cases, *new_rows), *columns
    )
    assert sorted(deduplicated_df.columns) == sorted(appends.DEDUPLICATED_SCHEMA.names)

    update_plans = [
        plan.split("InMemoryRelation") for plan in written_plans if "recent AS" in plan
    ]
    assert len(update_plans) == 5 and not any(
        "sha2" in uncached_plan for uncached_plan, *_ in update_plans
    )
    # The index is empty for the first non-empty batch, so its rows are cached only once.
    assert len(update_plans[1]) == 2


def test_empty_live_table_skips_lookup(spark, root):
    batch_df = spark.range(1).select(
        F.raise_error("computed").cast("long").alias("key")
    )
    live_table = LiveTable(spark, root, batch_df.schema, ["key"], lookup_by="key")
    assert live_table.versions_of(batch_df).count() == 0


def test_player_upsert(spark, tables, root, settings, run_with_a_stop):
    live_table = aggregates.live_roster(spark, root)
    run_with_a_stop(
        lambda df: aggregates.start_player_upsert(
            df, tables.mapping, live_table, settings
        )
    )
    assert_matches_sql(live_table.read(), duckdb_sql.LIVE_ROSTER_SQL, tables.folder)


def test_arrival_counts(spark, tables, root, settings, run_with_a_stop):
    live_table = aggregates.live_arrivals(spark, root)
    run_with_a_stop(
        lambda df: aggregates.start_arrival_counts(
            df, tables.mapping, live_table, settings
        )
    )
    assert_matches_sql(
        live_table.read(), duckdb_sql.HOURLY_ARRIVALS_SQL, tables.folder, summed=True
    )


def test_club_changes(spark, tables, root, tmp_path, settings, run_with_a_stop):
    live_table = club_changes.live_club_changes(spark, root)
    observations_path = str(tmp_path / "sightings")
    run_with_a_stop(
        lambda df: club_changes.start_club_changes(
            df, live_table, observations_path, settings
        )
    )
    assert_matches_sql(live_table.read(), duckdb_sql.CLUB_CHANGES_SQL, tables.folder)


def test_late_row_retracts_emitted_club_change(
    spark, root, tmp_path, landing, settings
):
    live_table = club_changes.live_club_changes(spark, root)
    observations_path = str(tmp_path / "sightings")

    def process_file(file_name: str, *overrides: dict) -> dict:
        pq.write_table(feed(spark, *overrides).toArrow(), landing / file_name)
        stream_df = read_feed_stream(spark, str(landing), settings)
        club_changes.start_club_changes(
            stream_df, live_table, observations_path, settings
        ).awaitTermination()
        return row_multiset(live_table.read(), "from_club", "to_club")

    march_row = {"snapshot_date": date(2025, 3, 1)}
    assert process_file("first", {}, march_row | {"club": "B"}) == {("A", "B"): 1}
    assert process_file("correction", march_row | {"received_at": day(2)}) == {}


def test_live_table_rejects_stream_with_different_checkpoint(
    spark, root, tmp_path, landing
):
    live_table = aggregates.live_arrivals(spark, root)

    def run_stream(checkpoint_name: str) -> None:
        settings = StreamSettings(str(tmp_path / checkpoint_name))
        stream_df = read_feed_stream(spark, str(landing), settings)
        aggregates.start_arrival_counts(
            stream_df, mapping(spark), live_table, settings
        ).awaitTermination()

    pq.write_table(feed(spark, {}).toArrow(), landing / "rows")
    run_stream("first")
    files_before = data_files(root)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream("second")
    assert data_files(root) == files_before


def test_csv_files_are_ingested_or_rejected_exactly_once(
    spark, root, tmp_path, landing, settings
):
    rejected_path = str(tmp_path / "refused")
    roster_lines = [",".join(CSV_HEADER), *["1,Ana,25,Atlantis,80,A,€1M,€10K"] * 2]
    original_overwrite = ParquetStore.overwrite_partitions

    def write_and_fail(*args, **kwargs) -> None:
        original_overwrite(*args, **kwargs)
        fail()

    def run_stream() -> None:
        query = appends.start_csv_ingest(
            str(landing), mapping(spark), root, rejected_path, settings
        )
        query.awaitTermination()

    write_csv_files(landing, roster_lines, ["ID", "1"])
    run_stream()
    write_csv_files(landing, roster_lines, ["Name", "Ana"], first_number=3)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(ParquetStore, "overwrite_partitions", write_and_fail)
        run_stream()
    run_stream()
    ingested_rows = row_multiset(
        appends.read_ingested(spark, root), "file_id", "market_value", "continent"
    )
    assert ingested_rows == {(1, 1e6, None): 1, (3, 1e6, None): 1}
    assert row_multiset(spark.read.parquet(rejected_path), "file_id") == {2: 1, 4: 1}


def test_live_table_compaction_preserves_data(spark, root):
    schema = StructType.fromDDL("key int, value int")
    live_table, expected = (
        LiveTable(spark, root, schema, ["key"], tidy_after_files=2),
        {},
    )
    updates = [
        {key: 0 for key in range(500)},
        {None: 1, 1: None},
        {2: 2},
        {1: 3, None: None},
        {2: 4},
    ]
    for batch_id, update in enumerate(updates):
        live_table.update(
            make_df(spark, schema, update.items()), batch_id, F.col("value").isNull()
        )
        expected = {
            key: value
            for key, value in (expected | update).items()
            if value is not None
        }
        assert row_multiset(live_table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(data_files(root)) <= 3
    live_table.merge_layers()
    base_df = spark.read.parquet(f"{root}/layer=base")
    assert row_multiset(base_df, "key", "value") == dict.fromkeys(expected.items(), 1)


def test_csv_ingest_is_independent_of_file_splits_and_batching(
    spark, root, tmp_path, landing, settings
):
    header = ",".join(CSV_HEADER)
    player_line = "1,Ana,25,Peru,80,A,€1M,€1K"
    rejected_path = str(tmp_path / "no")
    files = {
        7: [header, player_line, player_line, player_line, "2,Bo"],
        8: ["ID", "1", "2"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id in files
        for line_no, text in enumerate(files[file_id], start=1)
    ]
    archive_df = make_df(
        spark, "file_id bigint, line_no bigint, line_text string", lines
    )
    restore_files(archive_df, str(landing / "restored"), lines_per_part=3)
    write_csv_files(landing / "jan", [header, player_line])
    write_csv_files(landing / "feb", [header, player_line])
    write_csv_files(landing, [], first_number=9)
    small_batch_settings = replace(settings, max_batch_bytes=1)
    query = appends.start_csv_ingest(
        str(landing), mapping(spark), root, rejected_path, small_batch_settings
    )
    query.awaitTermination()
    ingested_df = appends.read_ingested(spark, root)
    assert query.lastProgress.batchId >= 5
    assert row_multiset(ingested_df.filter("file_id = 7"), "player_name") == {
        "Ana": 1,
        "Bo": 1,
    }
    assert sorted(row_multiset(ingested_df, "file_id").values()) == [1, 1, 2]
    assert row_multiset(spark.read.parquet(rejected_path), "file_id") == {8: 1, 9: 1}


def test_subsequent_batches_read_store_only_after_external_write(
    spark, store, landing, settings
):
    def process_file(file_name: str, *scores: int) -> None:
        pq.write_table(
            feed(spark, *({"score": score} for score in scores)).toArrow(),
            landing / file_name,
        )
        stream_df = read_feed_stream(spark, str(landing), settings).select(
            *PLAYER_COLUMNS
        )
        query = appends.start_incremental_load(
            stream_df, mapping(spark), store.root, settings
        )
        query.awaitTermination()

    store.append(stored(spark, {"score": 1}))
    process_file("first", 2)
    with unreadable(store.root):
        process_file("second", 1, 2, 3)
    store.append(stored(spark, {"score": 4}))
    process_file("third", 3, 4, 5)
    assert row_multiset(store.read(), "score") == dict.fromkeys(range(1, 6), 1)


def test_small_batch_lookup_avoids_full_live_table_scan(spark, root):
    df = spark.range(400_000).select(
        F.xxhash64("id").alias("key"), F.struct("id").alias("value")
    )
    live_table = LiveTable(spark, root, df.schema, ["key"], lookup_by="key")
    live_table.update(df.filter("value.id < 300000"), 0)
    live_table.merge_layers()
    live_table.update(df.filter("value.id >= 300000"), 1)
    batch_df = df.filter("value.id % 33000 = 0")
    matched_df = live_table.versions_of(batch_df)
    assert row_multiset(matched_df, "key") == row_multiset(batch_df, "key")
    assert rows_scanned(matched_df) < 400_000 / 5
    max_size_batch_df = df.filter("value.id % 400 = 0")
    assert live_table.versions_of(max_size_batch_df).count() == MAX_SEARCHED_VALUES

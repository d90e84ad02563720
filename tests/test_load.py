"""Tests for incremental loads: appended rows, load reports and recovery after interruption."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadledger.functions.money import MoneyFormat
from squadledger.history.store_audit import store_growth
from squadledger.operators import changes
from squadledger.plans.backfill import backfill
from squadledger.plans.load import (
    PendingLoad,
    find_partial_loads,
    load,
    open_batch,
    prepared_batch,
)
from squadledger.plans.prepare import preview_counts
from squadledger.plans.queries import incremental_load_idempotent
from squadledger.plans.spec import PLAYER_LOAD, RERUNNABLE_PLAYER_LOAD, LoadSpec
from squadledger.players import PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.sources.store import ParquetStore, StoreMismatchError
from squadledger.sources.tables import Tables
from tests.helpers import (
    row_multiset,
    data_files,
    day,
    fail,
    feed,
    make_df,
    mapping,
    get_physical_plan,
    players,
    stopping_appends,
    stored,
    unreadable,
)

# Each scenario: (successive batches, rows appended by the default spec, by the rerunnable spec).
LOAD_SCENARIOS = {
    "unchanged": (
        [[{}, {}, {"market_value": "€1000K"}], [{}], []],
        [1, 0, 0],
        [1, 0, 0],
    ),
    "club_alone": ([[{}, {"club": None}], [{"club": "B"}]], [2, 0], [2, 0]),
    "null_value": (
        [[{"market_value": None}], [{"market_value": "n/a"}]],
        [1, 1],
        [1, 0],
    ),
    "return_to_old_version": ([[{}], [{"score": 81}], [{}]], [1, 1, 0], [1, 1, 0]),
    "no_continent": ([[{"nationality": "Atlantis"}]] * 2, [0, 0], [1, 0]),
    "empty_continent": ([[{"nationality": "Blank"}]] * 2, [1, 0], [1, 0]),
}

# Rows that a restart could drop (differing only by club) or duplicate (containing a null).
EDGE_CASE_ROWS = [
    {"player_id": 2},
    {"player_id": 2, "club": "B"},
    {"age": None},
    {"nationality": "?"},
    {},
]


@pytest.mark.parametrize("rerunnable", [False, True])
@pytest.mark.parametrize("sequence", LOAD_SCENARIOS)
def test_rows_appended_by_successive_loads(spark, store, sequence, rerunnable):
    batches, *expected = LOAD_SCENARIOS[sequence]
    spec = RERUNNABLE_PLAYER_LOAD if rerunnable else PLAYER_LOAD
    appended_counts = []
    for day_num, batch in enumerate(batches, start=1):
        files_before = data_files(store.root)
        lookup_df = mapping(spark, Blank="")
        report = load(players(spark, *batch), lookup_df, store.root, spec, day(day_num))
        appended_counts.append(report.rows_appended)
        assert files_before.items() <= data_files(store.root).items()
        assert len(data_files(store.root)) - len(files_before) == len(report.appended)
    assert appended_counts == expected[rerunnable]
    assert store.read(STORE_SCHEMA).count() == sum(appended_counts)


def test_feed_loaded_twice_is_prepared_once(spark, awkward_dir, written_plans):
    with patch("squadledger.plans.load.open_batch", wraps=open_batch) as open_batch_spy:
        incremental_load_idempotent(spark, awkward_dir)
    assert open_batch_spy.call_count == 1
    assert sum("LeftAnti" in plan for plan in written_plans) == 2


@pytest.mark.parametrize(
    "spec", [PLAYER_LOAD, RERUNNABLE_PLAYER_LOAD], ids=["plain", "rerunnable"]
)
def test_prepared_batch_matches_direct_load_without_rereading_source(
    spark, store, tmp_path, spec
):
    null_or_blank_rows = [
        dict.fromkeys(PLAYER_COLUMNS),
        {"nationality": "Atlantis"},
        {"nationality": "Blank"},
    ]
    source_path = str(tmp_path / "source")
    lookup_df = mapping(spark, Blank="")
    players(spark, *(EDGE_CASE_ROWS + null_or_blank_rows) * 2).write.parquet(
        source_path
    )
    source_df = spark.read.parquet(source_path)
    timestamps = (day(1), day(2))
    reference_store = ParquetStore(spark, str(tmp_path / "separate"), "continent")
    expected = [
        load(source_df, lookup_df, reference_store.root, spec, ts) for ts in timestamps
    ]
    with prepared_batch(source_df, lookup_df, spec) as batch, unreadable(source_path):
        assert [
            load(batch, None, store.root, spec, ts) for ts in timestamps
        ] == expected
    assert row_multiset(store.read()) == row_multiset(reference_store.read())


def test_prepared_batch_rejects_lookup_or_spec_override(spark, root):
    with prepared_batch(players(spark), mapping(spark), PLAYER_LOAD) as batch:
        for lookup_df, spec in (
            (mapping(spark), PLAYER_LOAD),
            (None, RERUNNABLE_PLAYER_LOAD),
        ):
            with pytest.raises(ValueError, match="prepared with"):
                load(batch, lookup_df, root, spec)
        assert load(batch, None, root, PLAYER_LOAD).rows_appended == 0


def test_remapped_country_is_stored_under_both_continents(spark, store):
    for lookup_df in (mapping(spark), mapping(spark, Portugal="Iberia")):
        load(players(spark, {}), lookup_df, store.root, PLAYER_LOAD)
    assert row_multiset(store.read(), "continent") == {"Europe": 1, "Iberia": 1}


def test_different_batch_with_same_timestamp_is_separate_load(spark, store):
    load(players(spark, {}), mapping(spark), store.root, PLAYER_LOAD, day(1))
    batch_df = players(spark, {"club": "B"}, {"player_id": 2})
    report = load(batch_df, mapping(spark), store.root, PLAYER_LOAD, day(1))
    assert (report.existing, report.appended) == ({"Europe": 1}, {"Europe": 1})


@pytest.mark.parametrize(
    "spec", [PLAYER_LOAD, RERUNNABLE_PLAYER_LOAD], ids=["plain", "rerunnable"]
)
def test_large_load_counts_match_preview(spark, store, awkward_dir, monkeypatch, spec):
    monkeypatch.setattr(changes, "MAX_BROADCAST_FINGERPRINTS", 0)
    tables = Tables(spark, awkward_dir)
    store.append(tables.stored)
    expected = dict(
        preview_counts(tables.players, tables.mapping, tables.stored, spec).collect()
    )
    assert (
        load(tables.players, tables.mapping, store.root, spec).stage_counts()
        == expected
    )


def test_load_prunes_unaffected_partitions_and_fails_on_corrupt_partition(spark, store):
    store.append(stored(spark, {}))
    # Simulate a corrupt Parquet file.
    store.files.write_text(
        f"{store.root}/continent=Africa/broken.parquet", "not Parquet at all"
    )
    report = load(
        players(spark, {"score": 81}), mapping(spark), store.root, PLAYER_LOAD
    )
    assert report.appended == {"Europe": 1}
    files_before = data_files(store.root)
    batch_df = players(spark, {"score": 82}, {"nationality": "Côte d'Ivoire"})
    with pytest.raises(Exception, match="broken.parquet"):
        load(batch_df, mapping(spark), store.root, PLAYER_LOAD)
    assert data_files(store.root) == files_before


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.drop("age"),
        lambda df: df.withColumn("height", F.lit(1.8)),
        lambda df: df.withColumn("age", F.col("age").cast("bigint")),
        lambda df: df.drop("age").withColumn("nationality", F.lit("Côte d'Ivoire")),
    ],
    ids=["missing", "extra", "retyped", "in_a_new_continent"],
)
def test_schema_mismatch_fails_before_any_write(spark, store, drift):
    store.append(stored(spark, {}))
    paths_before = set(Path(store.root).rglob("*"))
    with pytest.raises(StoreMismatchError):
        load(
            drift(players(spark, {"score": 81})),
            mapping(spark),
            store.root,
            PLAYER_LOAD,
        )
    assert set(Path(store.root).rglob("*")) == paths_before


def test_strict_money_parsing_fails_before_any_write(spark, root):
    strict_spec = replace(PLAYER_LOAD, on_bad_money="raise")
    with pytest.raises(PySparkException, match="unreadable money"):
        load(players(spark, {}, {"salary": "n/a"}), mapping(spark), root, strict_spec)
    assert not Path(root).exists()


@pytest.mark.parametrize(
    "published", ["false", "club = 'A' AND continent = 'Europe'", "true"]
)
def test_restarted_load_matches_uninterrupted_load(spark, store, published):
    existing_df = stored(spark, {}, {"age": None})
    store.append(existing_df)
    with stopping_appends(published):
        load(
            players(spark, *EDGE_CASE_ROWS),
            mapping(spark),
            store.root,
            PLAYER_LOAD,
            day(2),
        )
    assert list(store.log.outcomes().values()) == ["failed"]
    assert bool(find_partial_loads(store)) == (published != "false")

    report = load(
        players(spark, *EDGE_CASE_ROWS), mapping(spark), store.root, PLAYER_LOAD
    )
    new_rows = [*EDGE_CASE_ROWS[:3], {"nationality": "?", "continent": "Unknown"}]
    expected_df = stored(
        spark, *(overrides | {"updated_at": day(2)} for overrides in new_rows)
    )
    assert row_multiset(store.read(STORE_SCHEMA)) == row_multiset(
        existing_df
    ) + row_multiset(expected_df)
    assert store.log.outcomes() == {report.run: "succeeded"}
    growth = row_multiset(store_growth(existing_df, store.read(STORE_SCHEMA)))
    assert set(growth) == {("Europe", 2, 3, 5, 2), ("Unknown", 0, 1, 1, 0)}


def test_restart_counts_existing_rows_with_aggregate_pushdown(
    spark, store, monkeypatch
):
    store.append(stored(spark, {}, {}, {"age": None}))
    batch_df = players(spark, *EDGE_CASE_ROWS * 2)
    with stopping_appends("club = 'A' AND continent = 'Europe'"):
        load(batch_df, mapping(spark), store.root, PLAYER_LOAD, day(2))

    plans, original_take = [], type(batch_df).take

    def record_plan_and_take(df, num):
        plans.append(get_physical_plan(df))
        return original_take(df, num)

    monkeypatch.setattr(type(batch_df), "take", record_plan_and_take)
    report = load(batch_df, mapping(spark), store.root, PLAYER_LOAD)
    assert (report.existing, report.appended) == (
        {"Europe": 3},
        {"Europe": 3, "Unknown": 1},
    )
    scans = [
        line for plan in plans for line in plan.splitlines() if "Scan parquet" in line
    ]
    assert scans and all("PushedAggregation: [COUNT(*)]" in scan for scan in scans)


def test_restart_shuffles_interrupted_run_rows_once(
    spark, store, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    batch_df = players(spark, *[*EDGE_CASE_ROWS, dict.fromkeys(PLAYER_COLUMNS)] * 2)
    with stopping_appends("club IS DISTINCT FROM 'B'"):
        load(batch_df, mapping(spark), store.root, PLAYER_LOAD, day(2))
    load(batch_df, mapping(spark), store.root, PLAYER_LOAD)
    assert list(row_multiset(store.read()).values()) == [1] * (len(EDGE_CASE_ROWS) + 1)
    # Only rows from earlier loads are aggregated before the anti join.
    assert written_plans[-1].count("LeftAnti") == 2
    assert written_plans[-1].count("hashpartitioning(_seen_") == 1


def test_uncommitted_files_from_killed_job_are_not_read_or_published(
    spark, store, tmp_path
):
    stored(spark, {}).write.partitionBy("continent").parquet(str(tmp_path / "task"))
    uncommitted_dir = Path(store.root, "_temporary/0/task_202501010000_0001_m_000000")
    shutil.copytree(tmp_path / "task", uncommitted_dir)
    # Simulate a file truncated mid-write.
    (uncommitted_dir / "continent=Europe/part-cut.parquet").write_text("PAR1")
    assert (
        load(players(spark, {}), mapping(spark), store.root, PLAYER_LOAD).rows_appended
        == 1
    )
    assert store.read().count() == 1


@pytest.mark.parametrize(
    "spec", [PLAYER_LOAD, RERUNNABLE_PLAYER_LOAD], ids=["plain", "rerunnable"]
)
def test_restarted_backfill_matches_sequential_snapshot_loads(
    spark, store, tmp_path, spec
):
    snapshots = {
        1: EDGE_CASE_ROWS,
        2: [{"score": 81}, {"age": None}],
        3: [{"club": "C"}, {"age": None}],
    }
    reference_store = ParquetStore(spark, str(tmp_path / "stepwise"), "continent")
    expected = {}
    for day_num, batch in snapshots.items():
        report = load(
            players(spark, *batch),
            mapping(spark),
            reference_store.root,
            spec,
            day(day_num),
        )
        expected |= {
            (day(day_num).date(), *count): 1 for count in report.appended.items()
        }

    dated_rows = (
        overrides | {"snapshot_date": date(2025, 1, day_num)}
        for day_num, batch in snapshots.items()
        for overrides in batch
    )
    backlog_df = feed(spark, *dated_rows).select(*PLAYER_COLUMNS, "snapshot_date")
    with stopping_appends("club = 'A' AND score = 80"):
        backfill(backlog_df, mapping(spark), store.root, spec)
    assert (
        row_multiset(backfill(backlog_df, mapping(spark), store.root, spec)) == expected
    )
    assert row_multiset(store.read()) == row_multiset(reference_store.read())


def test_load_supports_custom_schema_and_partition_column(spark, root):
    spec = LoadSpec.from_settings(
        {
            "lookup_on": "shop no.",
            "lookup_into": "region",
            "lookup_default": "none",
            "partition_column": "sold_on",
            "money_columns": ["price"],
            "money_format": {"symbols": ["$"], "scales": {"k": 1000}},
            "ignore_in_duplicates": ["till"],
            "ignore_in_changes": ["till"],
        }
    )
    assert spec.money_format == MoneyFormat(("$",), (("k", 1000),))
    schema = "`shop no.` int, sold_on date, price string, till int"
    sold_on = date(2025, 1, 1)
    regions_df = make_df(spark, "shop bigint, region string", [(1, "north")])
    first_batch = [(1, sold_on, "$2k", 1), (1, sold_on, "$2000", 2), (2, None, None, 1)]
    second_batch = [(1, sold_on, "$2k", 3), (1, sold_on, "$3k", 3), (2, None, None, 2)]
    reports = [
        load(make_df(spark, schema, batch), regions_df, root, spec)
        for batch in (first_batch, second_batch)
    ]
    assert reports[0].appended == {"2025-01-01": 1, None: 1}
    assert reports[1].appended == {"2025-01-01": 1}
    assert set(row_multiset(spark.read.parquet(root), "price", "till", "region")) == {
        (2000.0, 2, "north"),
        (3000.0, 3, "north"),
        (None, 1, "none"),
    }


@pytest.mark.parametrize(
    "change",
    [
        {"ignore_in_changes": ("continent",)},
        {"ignore_in_duplicates": ("continent",)},
        {"partition_column": "updated_at"},
        {"ignore_in_changes": "club"},
        {"lookup_on": ""},
    ],
)
def test_load_spec_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(PLAYER_LOAD, **change)


def test_only_change_detection_reads_existing_data(spark, store, monkeypatch):
    load(
        players(spark, {}, {"score": 1}),
        mapping(spark),
        store.root,
        PLAYER_LOAD,
        day(1),
    )
    with monkeypatch.context() as patcher, unreadable(store.root):
        patcher.setattr(
            PendingLoad, "_missing_rows", lambda pending, _: pending.batch.rows
        )
        patcher.setattr(ParquetStore, "schema", fail)
        report = load(
            players(spark, {"score": 2}), mapping(spark), store.root, PLAYER_LOAD
        )
        with pytest.raises(StoreMismatchError):
            load(
                players(spark, {}).drop("age"), mapping(spark), store.root, PLAYER_LOAD
            )
    assert (report.existing, report.appended) == ({"Europe": 2}, {"Europe": 1})
    store.append(stored(spark, {}))
    assert (
        load(players(spark, {}), mapping(spark), store.root, PLAYER_LOAD).existing[
            "Europe"
        ]
        == 4
    )


def test_load_fails_if_output_files_lack_run_prefix(spark, store, monkeypatch):
    original_append = ParquetStore.append
    monkeypatch.setattr(
        ParquetStore, "append", lambda self, df, file_prefix: original_append(self, df)
    )
    with pytest.raises(StoreMismatchError, match="not named after"):
        load(players(spark, {}), mapping(spark), store.root, PLAYER_LOAD)
    assert list(store.log.outcomes().values()) == ["failed"]


def test_restart_completes_on_remote_file_system(spark, remote_root):
    with stopping_appends("club = 'A'"):
        load(players(spark, *EDGE_CASE_ROWS), mapping(spark), remote_root, PLAYER_LOAD)
    report = load(
        players(spark, *EDGE_CASE_ROWS), mapping(spark), remote_root, PLAYER_LOAD
    )
    assert (
        report.rows_appended
        == spark.read.parquet(remote_root).count()
        == len(EDGE_CASE_ROWS)
    )

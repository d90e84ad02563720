"""Verify that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from squadledger.operators.bloom import build_bloom_filter, probe_bloom_filter
from squadledger.plans.prepare import clean
from squadledger.plans.spec import PLAYER_LOAD
from squadledger.players import MONEY_COLUMNS, PLAYER_COLUMNS
from squadledger.runtime.filesystem import FileSystem
from squadledger.sketches import queries
from squadledger.sketches.change_screen import VERSION_COLUMNS, save_store_bloom_filter
from squadledger.sketches.distinct_players import (
    estimate_players,
    save_sketches,
    sketch_players,
)
from squadledger.sources.tables import Tables
from tests.awkward_tables import SNAPSHOTS
from tests.helpers import row_multiset, feed, mapping


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(spark, request) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


@pytest.fixture
def placed(tables):
    return clean(tables.feed, tables.mapping, PLAYER_LOAD).filter(
        "continent IS NOT NULL"
    )


def test_approx_distinct_players_within_error_bounds(spark, tables, placed):
    ids_by_group = defaultdict(list)
    rows = row_multiset(
        placed.filter("player_id IS NOT NULL"),
        "snapshot_date",
        "continent",
        "player_id",
    )
    for snapshot_date, continent, player_id in rows.elements():
        for group in (
            (snapshot_date, continent),
            (snapshot_date, None),
            (None, continent),
            (None, None),
        ):
            ids_by_group[group].append(player_id)
    results = queries.approx_distinct_players(spark, tables.folder).collect()
    assert len(results) == len(ids_by_group)
    for snapshot_date, continent, row_count, estimate in results:
        assert row_count == len(ids_by_group[snapshot_date, continent])
        assert estimate == pytest.approx(
            len(set(ids_by_group[snapshot_date, continent])), rel=0.05, abs=2
        )


def test_sketches_from_overlapping_batches_match_single_pass(spark, awkward_dir, root):
    tables = Tables(spark, awkward_dir)
    snapshot_date = F.col("snapshot_date")
    save_sketches(
        tables.feed.filter(snapshot_date <= SNAPSHOTS[2]), tables.mapping, root
    )
    sketches_df = save_sketches(
        tables.feed.filter(snapshot_date >= SNAPSHOTS[2]), tables.mapping, root
    )
    expected_df = queries.approx_distinct_players(spark, awkward_dir)
    assert row_multiset(estimate_players(sketches_df)) == row_multiset(expected_df)


def test_empty_partitions_do_not_reduce_overall_estimate_precision(spark):
    player_ids = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    sketches_df = sketch_players(
        feed(spark, {}).withColumn("player_id", player_ids), mapping(spark)
    )
    assert (
        len(row_multiset(estimate_players(sketches_df.repartition(4)), "players")) == 1
    )
    assert row_multiset(estimate_players(sketches_df.filter("row_count = 0"))) == {
        (None, None, 0, 0): 1
    }


def test_approx_money_quantiles_within_error_bounds(spark, tables, placed):
    amounts_by_group = defaultdict(list)
    for column in MONEY_COLUMNS:
        for *group, amount in row_multiset(
            placed, "snapshot_date", "continent", column
        ).elements():
            if amount is not None:
                amounts_by_group[*group, column].append(amount)
    results = queries.approx_money_quantiles(spark, tables.folder).collect()
    assert len(results) == 4 * len(amounts_by_group)
    for *group, pct, value_count, estimate in results:
        values = sorted(amounts_by_group[*group])
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == estimate
        ]
        assert value_count == len(values)
        rank_error = min(abs(rank - value_count * pct / 100) for rank in ranks)
        assert rank_error <= 0.005 * value_count + 1


def test_approx_frequent_values_within_error_bounds(spark, tables):
    results = queries.approx_frequent_values(spark, tables.folder).collect()
    for column in PLAYER_COLUMNS:
        exact_counts = row_multiset(
            tables.feed.withColumn(column, F.col(column).cast("string")), column
        )
        total = exact_counts.total()
        estimates = {
            row.item: row.estimated_rows for row in results if row.column_name == column
        }
        assert {item for item in exact_counts if exact_counts[item] >= 0.01 * total} - {
            None
        } <= set(estimates)
        for item, estimate in estimates.items():
            assert (
                exact_counts[item]
                >= 0.005 * total
                >= abs(estimate - exact_counts[item])
            )


def test_change_screen_never_flags_stored_versions_as_new(spark, tables, placed):
    stored_versions = {
        version
        for version in row_multiset(tables.stored, *VERSION_COLUMNS)
        if None not in version
    }
    results = row_multiset(queries.approx_change_screen(spark, tables.folder))
    feed_versions = row_multiset(placed, *VERSION_COLUMNS).keys()
    assert (
        results.total() == len(feed_versions)
        and {row[:-1] for row in results} == feed_versions
    )
    positives = {row[:-1] for row in results if row[-1]}
    assert stored_versions & feed_versions <= positives
    assert not any(None in version for version in positives)
    assert (
        len(positives - stored_versions)
        <= 0.02 * len(feed_versions - stored_versions) + 5
    )


def test_bloom_filter_is_much_smaller_than_store(spark, sample_dir, root):
    tables = Tables(spark, sample_dir)
    fs = FileSystem(spark, root)
    save_store_bloom_filter(tables.stored, root)
    assert fs.usage(root)[1] * 5 < fs.usage(tables.path("stored_players"))[1]


def test_bloom_filter_has_no_false_negatives_and_under_one_percent_false_positives(
    spark,
):
    bloom_filter = build_bloom_filter(spark.range(50_000), ["id"])
    probed_df = probe_bloom_filter(spark.range(150_000), bloom_filter, ["id"], "passes")
    positive_counts = row_multiset(
        probed_df.filter("passes").selectExpr("id < 50000 AS is_member"), "is_member"
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 1_000

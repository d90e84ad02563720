"""Tests for physical plan properties that determine job performance on a cluster."""

import re

import pytest

from squadledger.catalog import get_table_jobs
from squadledger.history import queries as history
from squadledger.operators import queries as operators
from squadledger.plans import queries as plans
from squadledger.reports import queries as reports
from squadledger.sources import queries as sources
from tests.awkward_tables import write_edge_case_tables
from tests.compare import assert_matches_sql
from tests.helpers import COSTLY_NODES, get_physical_plan
from tests.test_results_match_sql import SQL_BY_JOB


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("name", get_table_jobs())
def test_jobs_avoid_python_udfs_and_cross_joins_and_handle_empty_tables(
    spark, empty_dir, name
):
    job = get_table_jobs()[name]
    result_df = job(spark, empty_dir)
    assert not re.search(COSTLY_NODES, get_physical_plan(result_df))
    if job in SQL_BY_JOB:
        assert_matches_sql(result_df, SQL_BY_JOB[job], empty_dir)
    else:
        assert all(row.row_count == 0 for row in result_df.collect())


def test_enrichment_prunes_columns_and_shuffles_only_lookup_table(spark, sample_dir):
    plan = get_physical_plan(operators.lookup_enrich(spark, sample_dir))
    assert "market_value" not in plan
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["_lookup_key"]


def test_change_detection_prunes_store_scan_and_shuffles_by_full_row(
    spark, sample_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(plans.change_detect(spark, sample_dir))
    (store_scan,) = (line for line in plan.splitlines() if "stored_players" in line)
    assert "club" not in store_scan and "updated_at" not in store_scan
    assert "PushedFilters: [IsNotNull(player_id)" in store_scan
    assert "SinglePartition" not in plan and "hashpartitioning(continent" not in plan


def test_scan_prunes_unaffected_partitions(spark, awkward_dir):
    files = " ".join(sources.partition_scan_optional(spark, awkward_dir).inputFiles())
    assert "continent=007" in files and "continent=Former" not in files


def test_current_players_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        history.current_players(spark, sample_dir)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


def test_top_players_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.top_players_by_continent(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)

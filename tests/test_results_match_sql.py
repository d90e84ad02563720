"""Verify each deterministic job against an independent reference query in DuckDB."""

import re

import pytest

from squadledger.history import duckdb_sql as history_sql
from squadledger.history import queries as history
from squadledger.operators import duckdb_sql as operators_sql
from squadledger.operators import queries as operators
from squadledger.plans import duckdb_sql as plans_sql
from squadledger.plans import queries as plans
from squadledger.quality import duckdb_sql as quality_sql
from squadledger.quality import queries as quality
from squadledger.reports import duckdb_sql as reports_sql
from squadledger.reports import queries as reports
from squadledger.sources import duckdb_sql as sources_sql
from squadledger.sources import queries as sources
from squadledger.streaming import duckdb_sql as streaming_sql
from squadledger.streaming import queries as streaming
from tests.compare import assert_matches_sql
from tests.helpers import COSTLY_NODES, get_physical_plan

SQL_BY_JOB = {
    plans.initial_load: plans_sql.FIRST_STORE_SQL,
    plans.incremental_load: plans_sql.LOADED_STORE_SQL,
    plans.incremental_load_idempotent: plans_sql.NULL_SAFE_LOADED_STORE_SQL,
    plans.snapshot_backfill: plans_sql.BACKFILLED_STORE_SQL,
    plans.validated_load: plans_sql.QUARANTINED_ROWS_SQL,
    plans.quarantine_replay: plans_sql.REPLAYED_ROWS_SQL,
    plans.prepare_batch: plans_sql.PREPARED_SNAPSHOTS_SQL,
    plans.change_detect: plans_sql.NEW_ROWS_SQL,
    plans.change_detect_null_safe: plans_sql.NULL_SAFE_NEW_ROWS_SQL,
    plans.stage_row_counts: plans_sql.STAGE_COUNTS_SQL,
    plans.player_upsert: plans_sql.MERGED_ROSTER_SQL,
    sources.partition_scan_optional: sources_sql.AFFECTED_STORED_ROWS_SQL,
    sources.partitioned_append_sink: sources_sql.ALL_STORED_ROWS_SQL,
    sources.parquet_overwrite_sink: sources_sql.NEWEST_SNAPSHOT_SQL,
    operators.lookup_enrich: operators_sql.FEED_CONTINENTS_SQL,
    operators.lookup_map_expr: operators_sql.CONTRACT_STATUS_SQL,
    operators.money_normalize: operators_sql.FEED_AMOUNTS_SQL,
    operators.audit_timestamp: operators_sql.STAMPED_FEED_SQL,
    operators.dedup_ignoring: operators_sql.DISTINCT_RAW_ROWS_SQL,
    operators.distinct_partitions: operators_sql.AFFECTED_CONTINENTS_SQL,
    operators.partition_filter: operators_sql.UNMAPPED_ROWS_SQL,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.money_format_audit: quality_sql.MONEY_FORMATS_SQL,
    quality.snapshot_delivery_report: quality_sql.DELIVERY_DELAYS_SQL,
    quality.snapshot_drift: quality_sql.DISTRIBUTION_DRIFT_SQL,
    quality.conflicting_player_rows: quality_sql.DUPLICATE_PLAYERS_SQL,
    quality.double_registrations: quality_sql.SIMILARLY_NAMED_IDS_SQL,
    quality.player_identity_groups: quality_sql.IDENTITY_GROUPS_SQL,
    quality.unmatched_nationalities: quality_sql.UNMAPPED_NATIONALITIES_SQL,
    quality.club_misspellings: quality_sql.MISSPELT_CLUBS_SQL,
    quality.value_outliers: quality_sql.WRONG_UNIT_VALUES_SQL,
    quality.store_health: quality_sql.STORE_FINDINGS_SQL,
    history.current_players: history_sql.CURRENT_ROSTER_SQL,
    history.player_history: history_sql.VERSION_HISTORY_SQL,
    history.player_history_update: history_sql.VERSION_HISTORY_SQL,
    history.snapshot_changes: history_sql.CHANGE_LOG_SQL,
    history.snapshot_gap_fill: history_sql.FILLED_GAPS_SQL,
    history.reverted_players: history_sql.REVERSIONS_SQL,
    history.change_classify: history_sql.LOAD_OUTCOMES_SQL,
    history.feed_store_reconcile: history_sql.RECONCILIATION_SQL,
    history.store_as_of_totals: history_sql.TOTALS_BY_LOAD_DAY_SQL,
    history.store_load_ledger: history_sql.LOAD_LEDGER_SQL,
    history.asof_lookup_enrich: history_sql.CONTINENTS_AT_ARRIVAL_SQL,
    history.lookup_changes: history_sql.MAPPING_CHANGES_SQL,
    reports.continent_rollup: reports_sql.ORIGIN_SUMMARY_SQL,
    reports.top_players_by_continent: reports_sql.MOST_VALUABLE_SQL,
    reports.club_payroll: reports_sql.PAYROLLS_SQL,
    reports.age_value_curve: reports_sql.VALUE_BY_AGE_SQL,
    reports.club_transfer_flows: reports_sql.TRANSFER_FLOWS_SQL,
    reports.club_transfer_rank: reports_sql.TRANSFER_PAGE_RANK_SQL,
    streaming.stream_csv_ingest: streaming_sql.INGESTED_ROWS_SQL,
    streaming.stream_player_upsert: streaming_sql.LIVE_ROSTER_SQL,
    streaming.stream_arrival_counts: streaming_sql.HOURLY_ARRIVALS_SQL,
    streaming.stream_club_changes: streaming_sql.CLUB_CHANGES_SQL,
}

# These jobs sum doubles, so floating-point rounding depends on row order.
AGGREGATION_JOBS = {
    history.feed_store_reconcile,
    history.store_as_of_totals,
    quality.snapshot_drift,
    reports.age_value_curve,
    reports.club_payroll,
    reports.club_transfer_flows,
    reports.club_transfer_rank,
    reports.continent_rollup,
    reports.top_players_by_continent,
    streaming.stream_arrival_counts,
}

# These jobs have nondeterministic columns: surrogate keys or values that depend on arrival order.
PARTIALLY_DETERMINISTIC_JOBS = {
    history.roster_warehouse: (
        history_sql.WAREHOUSE_FACTS_SQL,
        "club_key",
        "country_key",
    ),
    streaming.stream_deduplicate: (
        streaming_sql.DISTINCT_SNAPSHOT_ROWS_SQL,
        "received_at",
    ),
    streaming.stream_incremental_load: (
        streaming_sql.NEW_VERSIONS_SQL,
        "club",
        "updated_at",
    ),
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, written_plans, job):
    result_df = job(spark, sample_dir)
    assert_matches_sql(
        result_df, SQL_BY_JOB[job], sample_dir, summed=job in AGGREGATION_JOBS
    )
    assert not re.search(
        COSTLY_NODES, " ".join([*written_plans, get_physical_plan(result_df)])
    )


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_without_broadcasts_in_non_utc_time_zone(
    spark, awkward_dir, configure, job
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(
        job(spark, awkward_dir),
        SQL_BY_JOB[job],
        awkward_dir,
        summed=job in AGGREGATION_JOBS,
    )


@pytest.mark.parametrize(
    "job", PARTIALLY_DETERMINISTIC_JOBS, ids=lambda job: job.__name__
)
def test_deterministic_columns_match_sql_on_sample_tables(spark, sample_dir, job):
    sql, *nondeterministic_columns = PARTIALLY_DETERMINISTIC_JOBS[job]
    assert_matches_sql(
        job(spark, sample_dir).drop(*nondeterministic_columns), sql, sample_dir
    )

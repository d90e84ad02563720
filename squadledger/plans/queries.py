"""Entry points that run the load and maintenance jobs on the tables in a directory.

Jobs that write use a working copy and return the data read back from it.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.history.versions import get_latest_stored_rows
from squadledger.plans.backfill import backfill
from squadledger.plans.erasure import erase_players
from squadledger.plans.load import load, prepared_batch
from squadledger.plans.mirror import get_mirror_store, sync_mirror
from squadledger.plans.open_schema import load_open_csv
from squadledger.plans.prepare import (
    new_rows,
    prepare,
    prepare_snapshots,
    preview_counts,
)
from squadledger.plans.spec import PLAYER_LOAD, RERUNNABLE_PLAYER_LOAD, LoadSpec
from squadledger.plans.upsert import upsert_players
from squadledger.plans.validation import (
    load_validated,
    replay_quarantine,
    with_quarantine_reasons,
)
from squadledger.plans.working_copies import (
    restore_delivery,
    new_location,
    new_store,
    create_store_from_rows,
)
from squadledger.players import STORE_SCHEMA
from squadledger.runtime.scratch import released_afterwards
from squadledger.sources.tables import Tables

# A fixed load timestamp keeps the results deterministic.
LOAD_TIME = datetime(2025, 1, 1, tzinfo=UTC)
NEXT_DAY = LOAD_TIME + timedelta(days=1)


def prepare_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare every snapshot: add the continent, parse money, timestamp and deduplicate."""
    tables = Tables(spark, sf_dir)
    return prepare_snapshots(
        tables.feed.drop("received_at"), tables.mapping, PLAYER_LOAD
    )


def change_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a load and return the feed rows it would append. Nulls never compare equal."""
    return _dry_run(Tables(spark, sf_dir), PLAYER_LOAD)


def change_detect_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the idempotent load, using null-safe equality and keeping rows with no continent."""
    return _dry_run(Tables(spark, sf_dir), RERUNNABLE_PLAYER_LOAD)


def _dry_run(tables: Tables, spec: LoadSpec) -> DataFrame:
    batch = prepare(tables.players, tables.mapping, spec)
    return new_rows(batch, tables.stored, spec).drop(spec.stamp_column)


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts per load stage, plus existing and changed row counts per continent."""
    tables = Tables(spark, sf_dir)
    return preview_counts(tables.players, tables.mapping, tables.stored, PLAYER_LOAD)


def open_schema_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files with schema evolution and return the store's contents."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    source_path = restore_delivery(tables.csv_lines)
    load_open_csv(
        spark, source_path, tables.path("country_continents"), store.root, LOAD_TIME
    )
    return store.read(store.schema() or STORE_SCHEMA)


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full feed into an empty store and return its contents."""
    tables = Tables(spark, sf_dir)
    store = new_store(spark)
    load(tables.players, tables.mapping, store.root, PLAYER_LOAD, LOAD_TIME)
    return store.read(STORE_SCHEMA)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's new and changed rows to an existing store and return its contents."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    load(tables.players, tables.mapping, store.root, PLAYER_LOAD, LOAD_TIME)
    return store.read(STORE_SCHEMA)


def incremental_load_idempotent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the same feed idempotently on two consecutive days and return the store's contents."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    spec = RERUNNABLE_PLAYER_LOAD
    with released_afterwards(), prepared_batch(
        tables.players, tables.mapping, spec
    ) as batch:
        for load_time in (LOAD_TIME, NEXT_DAY):
            load(batch, None, store.root, spec, load_time)
    return store.read(STORE_SCHEMA)


def snapshot_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every snapshot, timestamped with its own date, and return the store's contents."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    backfill(tables.feed.drop("received_at"), tables.mapping, store.root, PLAYER_LOAD)
    return store.read(STORE_SCHEMA)


def validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a validated load and return the quarantined feed rows with their reasons."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    quarantine_path = new_location(spark, "quarantine")
    report = load_validated(
        tables.feed, tables.mapping, store.root, quarantine_path, LOAD_TIME
    )
    return report.quarantined


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and replay a load's quarantined rows a day later, and return the appended rows."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(tables.stored)
    quarantine_path = new_location(spark, "quarantine")
    report = load_validated(
        tables.feed, tables.mapping, store.root, quarantine_path, LOAD_TIME
    )
    return replay_quarantine(
        report.quarantined, tables.mapping, store.root, NEXT_DAY
    ).appended_rows


def player_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed and return the current roster with each player's merge action."""
    tables = Tables(spark, sf_dir)
    store = create_store_from_rows(get_latest_stored_rows(tables.stored))
    actions = upsert_players(store, tables.feed, tables.mapping, LOAD_TIME)
    return store.read(STORE_SCHEMA).join(actions, "player_id")

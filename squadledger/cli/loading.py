"""Commands that ingest data and lookup mappings."""

import json
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from squadledger.cli.common import Outcome, read_feed, open_store, count_by_value
from squadledger.history.history_table import (
    update_history,
    read_history,
    rebuild_history,
)
from squadledger.history.warehouse import Warehouse
from squadledger.operators.partitions import collect_report
from squadledger.plans import csv_load, validation
from squadledger.plans.backfill import backfill
from squadledger.plans.load import load
from squadledger.plans.open_schema import OPEN_PLAYER_LOAD, load_open_csv
from squadledger.plans.prepare import preview_counts
from squadledger.plans.spec import HEADER_NAMED_PLAYER_LOAD, PLAYER_LOAD, LoadSpec
from squadledger.plans.upsert import upsert_players
from squadledger.players import PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.runtime.filesystem import FileSystem
from squadledger.sources.csv_files import read_csv
from squadledger.sources.lookups import check_responses, read_mapping
from squadledger.sources.mapping_service import fetch_response
from squadledger.sources.store import ParquetStore


def load_csv(
    spark: SparkSession,
    *,
    source: str,
    mapping: str,
    target: str,
    at: datetime | None = None,
    columns: str = "standard",
    refused: str | None = None,
    rerunnable: bool = False,
    strict_money: bool = False,
) -> Outcome:
    """Append new rows from roster CSV files to the store."""
    if columns == "inferred":
        spec = _apply_load_options(HEADER_NAMED_PLAYER_LOAD, rerunnable, strict_money)
        return csv_load.load_inferred_csv(
            spark, source, mapping, target, at, spec
        ).stage_counts()
    is_open_schema = columns == "open"
    job, spec = (
        (load_open_csv, OPEN_PLAYER_LOAD)
        if is_open_schema
        else (csv_load.load_csv, PLAYER_LOAD)
    )
    report = job(
        spark,
        source,
        mapping,
        target,
        at,
        _apply_load_options(spec, rerunnable, strict_money),
    )
    if refused:
        rejected_files_df = report.refused_files.withColumn(
            "run", F.lit(report.load.run)
        )
        ParquetStore(spark, refused, "run").overwrite_partitions(rejected_files_df)
    return {**report.load.stage_counts(), "refused_files": report.refused_files.count()}


def load_feed(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    at: datetime | None = None,
    quarantine: str | None = None,
    rerunnable: bool = False,
    strict_money: bool = False,
) -> Outcome:
    """Append new feed rows to the store, optionally routing invalid rows to a quarantine table."""
    feed_df = read_feed(spark, feed)
    lookup = read_mapping(spark, mapping)
    spec = _apply_load_options(PLAYER_LOAD, rerunnable, strict_money)
    if quarantine is None:
        return load(
            feed_df.select(*PLAYER_COLUMNS), lookup, target, spec, at
        ).stage_counts()
    report = validation.load_validated(
        feed_df, lookup, target, quarantine, at, strict_money, spec
    )
    return report.counts()


def load_table(
    spark: SparkSession,
    *,
    source: str,
    mapping: str,
    target: str,
    spec: str,
    file_format: str = "parquet",
    at: datetime | None = None,
) -> Outcome:
    """Incrementally load any table using a JSON load spec."""
    load_spec = LoadSpec.from_settings(
        json.loads(FileSystem(spark, spec).read_text(spec))
    )
    source_df = (
        read_csv(spark, source) if file_format == "csv" else spark.read.parquet(source)
    )
    return load(
        source_df, read_mapping(spark, mapping), target, load_spec, at
    ).stage_counts()


def preview(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    rerunnable: bool = False,
) -> Outcome:
    """Dry-run a feed load and count the rows it would append."""
    feed_df = read_feed(spark, feed).select(*PLAYER_COLUMNS)
    stored_df = open_store(spark, target).read(STORE_SCHEMA)
    spec = _apply_load_options(PLAYER_LOAD, rerunnable)
    return dict(
        collect_report(
            preview_counts(feed_df, read_mapping(spark, mapping), stored_df, spec)
        )
    )


def catch_up(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    rerunnable: bool = False,
) -> Outcome:
    """Backfill snapshots as if each had been loaded on its snapshot date."""
    spec = _apply_load_options(PLAYER_LOAD, rerunnable)
    feed_df = read_feed(spark, feed).drop("received_at")
    appended_df = backfill(feed_df, read_mapping(spark, mapping), target, spec)
    report_df = appended_df.withColumn(
        "snapshot_date", F.col("snapshot_date").cast("string")
    )
    return [row.asDict() for row in report_df.toLocalIterator()]


def replay(
    spark: SparkSession,
    *,
    quarantine: str,
    mapping: str,
    target: str,
    at: datetime | None = None,
) -> Outcome:
    """Repair money values in quarantined rows and load the rows that now pass validation."""
    quarantined_df = ParquetStore(spark, quarantine, "run").read()
    lookup = read_mapping(spark, mapping)
    return validation.replay_quarantine(
        quarantined_df, lookup, target, at
    ).stage_counts()


def upsert(
    spark: SparkSession,
    *,
    feed: str,
    mapping: str,
    target: str,
    at: datetime | None = None,
) -> Outcome:
    """Upsert the feed into a table with one row per player."""
    lookup = read_mapping(spark, mapping)
    actions_df = upsert_players(
        open_store(spark, target), read_feed(spark, feed), lookup, at
    )
    return count_by_value(actions_df, "merge_action")


def history(
    spark: SparkSession, *, feed: str, target: str, snapshot: date | None = None
) -> Outcome:
    """Rebuild the player history table, or update it incrementally with one snapshot."""
    if snapshot:
        update_history(
            read_feed(spark, feed).filter(F.col("snapshot_date") == snapshot), target
        )
    else:
        rebuild_history(read_feed(spark, feed), target)
    return {"versions": read_history(spark, target).count()}


def publish(spark: SparkSession, *, feed: str, mapping: str, target: str) -> Outcome:
    """Publish feed snapshots to a warehouse fact table with club and country dimensions."""
    return Warehouse(spark, target).publish(
        read_feed(spark, feed), read_mapping(spark, mapping)
    )


def fetch_mapping(spark: SparkSession, *, url: str, target: str) -> Outcome:
    """Call the mapping service and append its response to the response log."""
    response_df = fetch_response(spark, url)
    response_df.write.parquet(target, mode="append")
    return (
        check_responses(response_df)
        .select("fetch_id", "http_status", "problem")
        .first()
        .asDict()
    )


COMMANDS = (
    load_csv,
    load_feed,
    load_table,
    preview,
    catch_up,
    replay,
    upsert,
    history,
    publish,
    fetch_mapping,
)


def _apply_load_options(
    spec: LoadSpec, rerunnable: bool, strict_money: bool = False
) -> LoadSpec:
    spec = spec.rerunnable() if rerunnable else spec
    return replace(spec, on_bad_money="raise") if strict_money else spec

"""Entry points that run the data quality checks on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.plans.working_copies import new_location, create_store_with_load_layout
from squadledger.quality.csv_checks import check_files, infer_types, quarantine_lines
from squadledger.quality.drift import distribution_drift
from squadledger.quality.duplicates import (
    find_duplicate_registrations,
    resolve_identities,
    find_duplicate_players,
)
from squadledger.quality.profiles import audit_money, delivery_report, profile_columns
from squadledger.quality.store_checks import check_store
from squadledger.quality.suspects import (
    find_misspelt_clubs,
    find_unmapped_nationalities,
    find_wrong_unit_values,
)
from squadledger.sources.tables import Tables


def feed_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, max length and mode per snapshot and column."""
    return profile_columns(Tables(spark, sf_dir).feed)


def money_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the money formats in each snapshot, including unparseable values."""
    return audit_money(Tables(spark, sf_dir).feed)


def snapshot_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report arrival delays and redeliveries per snapshot."""
    return delivery_report(Tables(spark, sf_dir).feed)


def snapshot_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each column's distribution drift between consecutive snapshots."""
    return distribution_drift(Tables(spark, sf_dir).feed)


def conflicting_player_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find players with multiple rows in a snapshot and report whether those rows conflict."""
    return find_duplicate_players(Tables(spark, sf_dir).feed)


def double_registrations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find id pairs that likely belong to the same person, using fuzzy name matching."""
    return find_duplicate_registrations(Tables(spark, sf_dir).feed)


def player_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each player id to a person, following id and name changes transitively."""
    tables = Tables(spark, sf_dir)
    return resolve_identities(tables.feed, tables.stored)


def unmatched_nationalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nationalities missing from the mapping and suggest the closest matching country."""
    tables = Tables(spark, sf_dir)
    return find_unmapped_nationalities(tables.feed, tables.mapping)


def club_misspellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find misspelt club names that cause false transfers and suggest the intended club."""
    return find_misspelt_clubs(Tables(spark, sf_dir).feed)


def value_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored market values that were likely delivered in the wrong unit."""
    return find_wrong_unit_values(Tables(spark, sf_dir).stored)


def store_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report file, duplicate and misplaced row counts and the maintenance due per continent."""
    tables = Tables(spark, sf_dir)
    return check_store(create_store_with_load_layout(tables.stored), tables.mapping)

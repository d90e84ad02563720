"""Query entry points that run the reports on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.history.versions import get_latest_stored_rows
from squadledger.reports.roster import (
    rank_players_by_value,
    summarise_payrolls,
    summarise_origins,
    summarise_value_by_age,
)
from squadledger.reports.transfers import (
    summarise_transfer_flows,
    compute_transfer_page_rank,
)
from squadledger.sources.tables import Tables


def continent_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise current players by nationality, by continent and overall."""
    return summarise_origins(get_latest_stored_rows(Tables(spark, sf_dir).stored))


def top_players_by_continent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten current players by market value for each continent."""
    return rank_players_by_value(get_latest_stored_rows(Tables(spark, sf_dir).stored))


def club_payroll(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's squad size, continent count, payroll, market value and top earner."""
    return summarise_payrolls(get_latest_stored_rows(Tables(spark, sf_dir).stored))


def age_value_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the market value of current players by continent and age."""
    return summarise_value_by_age(get_latest_stored_rows(Tables(spark, sf_dir).stored))


def club_transfer_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and total value of transfers between each pair of clubs."""
    return summarise_transfer_flows(Tables(spark, sf_dir).feed)


def club_transfer_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's PageRank in the transfer graph."""
    return compute_transfer_page_rank(Tables(spark, sf_dir).feed)

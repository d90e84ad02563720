"""Queries that train and apply the models on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.history.versions import get_latest_stored_rows
from squadledger.models.exit_risk import backtest_exit_risk, forecast_exit_risk
from squadledger.models.market_value import train_market_value_model
from squadledger.models.segments import segment_players
from squadledger.operators.clean import normalize_money
from squadledger.players import MONEY_COLUMNS
from squadledger.sources.tables import Tables


def market_value_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the market value of every feed row with a model trained on the stored rows."""
    tables = Tables(spark, sf_dir)
    feed = tables.feed.select(
        "player_id", "snapshot_date", "age", "score", "salary", "market_value"
    )
    estimate = train_market_value_model(tables.stored)
    return normalize_money(feed, MONEY_COLUMNS).withColumn("estimate", estimate)


def player_exit_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual exits for players in the second-latest snapshot."""
    return backtest_exit_risk(Tables(spark, sf_dir).feed)


def player_exit_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the risk that each player in the latest snapshot is missing from the next one."""
    return forecast_exit_risk(Tables(spark, sf_dir).feed)


def player_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the current players into eight segments."""
    return segment_players(get_latest_stored_rows(Tables(spark, sf_dir).stored))

"""Tests for model quality against simple baselines on held-out data, and for edge-case inputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from squadledger.models import queries
from squadledger.models.exit_risk import backtest_exit_risk, forecast_exit_risk
from squadledger.models.market_value import train_market_value_model
from squadledger.models.segments import segment_players
from squadledger.sources.tables import Tables
from tests.helpers import row_multiset, feed, make_df, stored

VALID_ROW_FILTER = "15 <= age <= 50 and 1 <= score <= 99 and market_value > 0"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_value_estimates_outperform_age_and_score_baseline(spark, sample_dir):
    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(pdf)), pdf.age, pdf.score])

    train_pdf = (
        Tables(spark, sample_dir).stored.toArrow().to_pandas().query(VALID_ROW_FILTER)
    )
    weights = np.linalg.lstsq(
        build_design_matrix(train_pdf), np.log(train_pdf.market_value)
    )[0]
    predictions_pdf = (
        queries.market_value_estimate(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(predictions_pdf) == Tables(spark, sample_dir).feed.count()
    test_pdf = predictions_pdf.query(VALID_ROW_FILTER)
    log_actual = np.log(test_pdf.market_value)
    baseline_mae = np.abs(build_design_matrix(test_pdf) @ weights - log_actual).mean()
    assert np.abs(np.log(test_pdf.estimate) - log_actual).mean() < baseline_mae


@pytest.mark.parametrize(
    "training",
    [
        [],
        [{}],
        [{"salary": None}, {"salary": None, "market_value": 2e6}],
        [
            {"age": age, "salary": 10.0**age, "market_value": 1e3 * age}
            for age in range(15, 50)
        ],
    ],
    ids=["nothing", "one_row", "constant_inputs", "huge_salaries"],
)
def test_value_estimate_is_always_positive_and_finite(spark, training):
    edge_cases = [
        (None, None, None),
        (-(2**31), 2**31 - 1, -5.0),
        (25, 80, 1e308),
        (50, 1, float("nan")),
    ]
    df = make_df(spark, "age int, score int, salary double", edge_cases)
    estimate_col = train_market_value_model(stored(spark, *training))
    assert all(
        0 < value < float("inf") for (value,) in df.select(estimate_col).collect()
    )


def test_exit_risk_auc_is_comparable_to_salary_baseline_and_calibrated(
    spark, large_sample_dir
):
    test_pdf = queries.player_exit_risk(spark, large_sample_dir).toArrow().to_pandas()
    assert test_pdf.exited.sum() >= 50 and test_pdf.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(-test_pdf.salary.fillna(0), test_pdf.exited)
    assert compute_roc_auc(test_pdf.risk, test_pdf.exited) >= baseline_auc - 0.03
    assert 0.5 <= test_pdf.risk.mean() / test_pdf.exited.mean() <= 2


def test_backtest_does_not_leak_future_data(spark, awkward_dir):
    feed_df = Tables(spark, awkward_dir).feed
    *_, test_date, latest_date = sorted(row_multiset(feed_df, "snapshot_date"))
    backtest = backtest_exit_risk(feed_df).collect()
    forecast = forecast_exit_risk(
        feed_df.where(F.col("snapshot_date") < latest_date)
    ).collect()
    risks = [
        {row.player_id: row.risk for row in result} for result in (backtest, forecast)
    ]
    assert risks[0] == pytest.approx(risks[1])
    player_dates = row_multiset(
        feed_df.where("player_id IS NOT NULL"), "player_id", "snapshot_date"
    )
    assert {row.player_id: row.exited for row in backtest} == {
        player: (player, latest_date) not in player_dates
        for player, day in player_dates
        if day == test_date
    }


def test_backtest_requires_three_snapshots_and_handles_zero_exits(spark):
    snapshots = [{"snapshot_date": date(2025, month, 1)} for month in (1, 2, 3)]
    assert backtest_exit_risk(feed(spark, *snapshots[:2])).count() == 0
    (row,) = backtest_exit_risk(feed(spark, *snapshots)).collect()
    assert not row.exited and 0 < row.risk < 0.5


def test_segments_are_compact_and_assign_players_to_nearest_centroid(spark, sample_dir):
    players_pdf = queries.player_segments(spark, sample_dir).toArrow().to_pandas()
    features = players_pdf[["age", "score"]].join(
        np.log(players_pdf[["market_value", "salary"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(players_pdf.segment).mean()
    assert list(centroids.index) == list(range(8))
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == players_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[players_pdf.index, players_pdf.segment].sum()
        <= (features**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("sound_players", [0, 1, 3])
def test_segmentation_groups_identical_players_and_excludes_invalid_rows(
    spark, sound_players
):
    valid_rows = ({"player_id": i} for i in range(sound_players))
    roster_df = stored(
        spark, *valid_rows, {"age": 124}, {"salary": 0.0}, {"score": None}
    )
    assert (
        list(row_multiset(segment_players(roster_df), "segment").elements())
        == [0] * sound_players
    )

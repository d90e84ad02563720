"""Predict which players will be missing from the next snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.history.timelines import is_missing_from_next_snapshot
from squadledger.history.versions import get_snapshot_rows, with_neighbouring_snapshots
from squadledger.models.features import (
    assemble_features,
    clamp,
    hinge,
    linear_score,
    plausible_or_null,
    weighted_mean,
)
from squadledger.runtime.scratch import materialize

# Sentinel value that feed providers use for players without a club.
NO_CLUB = "Unattached"


def label_exits(feed: DataFrame) -> DataFrame:
    """Label each player in each snapshot with whether they ``exited`` before ``next_snapshot``."""
    snapshots_df = with_neighbouring_snapshots(get_snapshot_rows(feed), feed)
    return snapshots_df.select(
        *(
            "player_id",
            "age",
            "score",
            "club",
            "salary",
            "snapshot_date",
            "next_snapshot",
        ),
        is_missing_from_next_snapshot().alias("exited"),
    )


def train_exit_risk_model(labelled_df: DataFrame) -> Column:
    """Fit the model and return an exit probability expression over age, score, club and salary.

    Rows with identical features and label are first aggregated into one weighted example, so
    logistic regression iterations do not slow down as the feed grows.
    """
    base_features = _base_features()
    examples = materialize(
        labelled_df.groupBy(
            *(expr.alias(name) for name, expr in base_features.items()), "exited"
        ).count(),
        rows=F.sum("count"),
        exits=F.sum(F.col("exited").cast("int") * F.col("count")),
        **{name: weighted_mean(F.col(name)) for name in ("age", "score", "log_salary")},
    )
    n_rows = examples.measures["rows"] or 0
    n_exits = examples.measures["exits"] or 0
    if n_exits in (0, n_rows):
        return F.lit((n_exits + 1) / (n_rows + 2))
    training_df = examples.rows.select(
        assemble_features(
            _build_features(
                {name: F.col(name) for name in base_features}, examples.measures
            )
        ),
        F.col("exited").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        training_df
    )
    examples.release()
    features = _build_features(base_features, examples.measures)
    return 1 / (
        1
        + F.exp(-linear_score(features, model.coefficients.toArray(), model.intercept))
    )


def backtest_exit_risk(feed: DataFrame) -> DataFrame:
    """Return the predicted risk and actual outcome for each player in the second-latest snapshot.

    The model is trained on earlier snapshots only. The result is empty if the feed has fewer than
    three snapshots.
    """
    labelled_df = materialize(label_exits(feed)).rows
    latest_dates = (
        feed.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).take(3)
    )
    test_date = F.lit(latest_dates[1].snapshot_date if len(latest_dates) == 3 else None)
    risk = train_exit_risk_model(labelled_df.filter(F.col("snapshot_date") < test_date))
    test_df = labelled_df.filter(F.col("snapshot_date") == test_date)
    return test_df.select(
        "player_id", "age", "score", "salary", "exited", risk.alias("risk")
    )


def forecast_exit_risk(feed: DataFrame) -> DataFrame:
    """Predict exit risk for players in the latest snapshot, training on all earlier snapshots."""
    labelled_df = materialize(label_exits(feed)).rows
    is_latest = F.col("next_snapshot").isNull()
    risk = train_exit_risk_model(labelled_df.filter(~is_latest))
    latest_df = labelled_df.filter(is_latest)
    return latest_df.select(
        "player_id", "age", "score", "club", "salary", risk.alias("risk")
    )


def _base_features() -> dict[str, Column]:
    salary = F.col("salary")
    return {
        "age": plausible_or_null("age"),
        "score": plausible_or_null("score"),
        "log_salary": F.round(clamp(F.log(salary), 0, 25), 1),
        "is_unpaid": F.coalesce(salary <= 0, F.lit(False)),
        "lacks_salary": salary.isNull(),
        "lacks_club": F.coalesce(F.col("club").isin("", NO_CLUB), F.lit(True)),
    }


def _build_features(
    base_features: dict[str, Column], stats: dict[str, float | None]
) -> list[Column]:
    imputed = {
        name: F.coalesce(expr.cast("double"), F.lit(stats.get(name) or 0.0))
        for name, expr in base_features.items()
    }
    return [*imputed.values(), hinge(imputed["age"], 27)]

"""Estimate market value from age, score and salary."""

import math
from collections.abc import Mapping

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.models.features import (
    assemble_features,
    clamp,
    hinge,
    is_positive_amount,
    is_valid_training_row,
    linear_score,
    plausible_or_null,
    weighted_mean,
)
from squadledger.runtime.scratch import ScratchTable, materialize, released_afterwards

_AGE_KNOTS = (22, 27, 31, 35)

# Bin width for log value and log salary when aggregating rows into weighted examples.
_CELL_WIDTH = 0.25

# Examples whose residual in the initial fit exceeds this multiple of the RMSE are treated as
# outliers, on the assumption that their amounts use the wrong unit.
_OUTLIER_RMSE_MULTIPLIER = 2.5


def train_market_value_model(stored_df: DataFrame) -> Column:
    """Fit the model and return a euro value expression over ``age``, ``score`` and ``salary``.

    Log market value is fitted by least squares on the valid stored rows, then refitted without
    the outliers from the initial fit. The estimate is always positive and finite: implausible or
    missing inputs are imputed with the mean. With no training data, the estimate is 1.
    """
    with released_afterwards():
        examples = _build_training_examples(stored_df)
        min_label = examples.measures["lowest"]
        max_label = examples.measures["highest"]
        if min_label == max_label:
            return F.exp(F.lit(min_label or 0.0))
        features = _build_features(examples.measures)
        initial_fit, rmse = _fit_log_value(examples.rows, features)
        is_inlier = (
            F.abs(F.col("label") - initial_fit)
            <= _OUTLIER_RMSE_MULTIPLIER * rmse + 1e-6
        )
        final_fit, _ = _fit_log_value(examples.rows.filter(is_inlier), features)
    return F.exp(clamp(final_fit, min_label - 1, max_label + 1))


def _build_training_examples(stored_df: DataFrame) -> ScratchTable:
    """Average the valid rows per bin, so both fits share one scan regardless of store size."""
    log_value = F.log("market_value")
    bins = stored_df.filter(is_valid_training_row()).groupBy(
        "age",
        "score",
        F.floor(log_value / _CELL_WIDTH),
        F.floor(_log_salary() / _CELL_WIDTH),
    )
    means_df = bins.agg(
        F.exp(F.avg(_log_salary())).alias("salary"),
        F.avg(log_value).alias("label"),
        F.count("*").alias("count"),
    )
    return materialize(
        means_df.select("age", "score", "salary", "label", "count"),
        age=weighted_mean(F.col("age")),
        score=weighted_mean(F.col("score")),
        log_salary=weighted_mean(_log_salary()),
        log_salary_squared=weighted_mean(_log_salary() ** 2),
        lowest=F.min("label"),
        highest=F.max("label"),
    )


def _fit_log_value(
    examples_df: DataFrame, features: list[Column]
) -> tuple[Column, float]:
    """Fit a linear regression on log value and return its prediction expression and RMSE."""
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="count")
    model = estimator.fit(
        examples_df.select(assemble_features(features), "label", "count")
    )
    prediction = linear_score(features, model.coefficients.toArray(), model.intercept)
    return prediction, model.summary.rootMeanSquaredError


def _log_salary() -> Column:
    return F.when(is_positive_amount("salary"), F.log("salary"))


def _build_features(stats: Mapping[str, float | None]) -> list[Column]:
    age = F.coalesce(plausible_or_null("age"), F.lit(stats["age"]))
    score = F.coalesce(plausible_or_null("score"), F.lit(stats["score"]))
    mean_log_salary = stats["log_salary"] or 0.0
    clamp_limit = 3 * math.sqrt(
        max((stats["log_salary_squared"] or 0.0) - mean_log_salary**2, 0.0)
    )
    is_unpaid = _log_salary().isNull().cast("double")
    return [
        age,
        *(hinge(age, knot) for knot in _AGE_KNOTS),
        score,
        F.zeroifnull(clamp(_log_salary() - mean_log_salary, -clamp_limit, clamp_limit)),
        is_unpaid,
        is_unpaid * (score - stats["score"]),
    ]

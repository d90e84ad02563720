"""Feature engineering helpers that are robust to null and out-of-range values."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

PLAUSIBLE_RANGES = {"age": (15, 50), "score": (1, 99)}


def plausible_or_null(col_name: str) -> Column:
    """Return the age or score column with values outside its plausible range set to null."""
    return F.when(F.col(col_name).between(*PLAUSIBLE_RANGES[col_name]), F.col(col_name))


def is_positive_amount(col_name: str) -> Column:
    """Check whether a monetary amount is positive and finite."""
    return (F.col(col_name) > 0) & (F.col(col_name) < float("inf"))


def is_valid_training_row() -> Column:
    """Check whether a row has a plausible age and score and a positive, finite market value."""
    return (
        plausible_or_null("age").isNotNull()
        & plausible_or_null("score").isNotNull()
        & is_positive_amount("market_value")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def hinge(value: Column, knot: float) -> Column:
    """Return ``max(value - knot, 0)``, which lets a linear model change slope at the knot."""
    return F.greatest(value - knot, F.lit(0))


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean weighted by ``count``, ignoring nulls."""
    return F.sum(value * F.col("count")) / F.sum(
        F.when(value.isNotNull(), F.col("count"))
    )


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column expected by Spark ML estimators."""
    return array_to_vector(
        F.array(*(value.cast("double") for value in features))
    ).alias("features")


def linear_score(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring needs no ML vectors."""
    terms = (
        value.cast("double") * float(weight) for value, weight in zip(features, weights)
    )
    return sum(terms, F.lit(float(intercept)))

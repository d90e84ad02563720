"""Cluster players into segments by age, score, market value and salary."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.models.features import (
    assemble_features,
    is_positive_amount,
    is_valid_training_row,
)
from squadledger.runtime.scratch import materialize

_KMEANS_SEEDS = (1, 2, 3)


def segment_players(roster: DataFrame, n_segments: int = 8) -> DataFrame:
    """Return the players with valid features, each with a k-means cluster id in ``segment``.

    Age, score, log market value and log salary are standardized to unit variance, so each
    feature has equal weight.
    """
    features = {
        "age": F.col("age"),
        "score": F.col("score"),
        "market_value": F.log("market_value"),
        "salary": F.log("salary"),
    }
    players = materialize(
        roster.filter(is_valid_training_row() & is_positive_amount("salary")).select(
            "player_id", *features
        ),
        **{f"mean_{name}": F.avg(expr) for name, expr in features.items()},
        **{f"spread_{name}": F.stddev_pop(expr) for name, expr in features.items()},
    )
    # Spark's k-means fails on fewer than two distinct points.
    if not any(players.measures[f"spread_{name}"] for name in features):
        return players.rows.withColumn("segment", F.lit(0))
    scaled_features = [
        (expr - players.measures[f"mean_{name}"])
        / (players.measures[f"spread_{name}"] or 1.0)
        for name, expr in features.items()
    ]
    features_df = players.rows.select("*", assemble_features(scaled_features))
    return _fit_kmeans(features_df, n_segments).transform(features_df).drop("features")


def _fit_kmeans(features_df: DataFrame, n_segments: int) -> KMeansModel:
    """Fit k-means, retrying with another seed if any cluster is empty."""
    estimator = KMeans(k=n_segments, maxIter=50, tol=0.01, predictionCol="segment")
    for seed in _KMEANS_SEEDS:
        model = estimator.setSeed(seed).setInitSteps(2 * seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            break
    return model

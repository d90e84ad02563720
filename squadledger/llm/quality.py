"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and a label model estimates their accuracies from their
agreement across the corpus. Its posteriors are the soft labels for a logistic regression on hashed
features, which generalises to texts where the labellers abstain or disagree.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column
from squadledger.llm.documents import sample_texts, unpack_row_struct, row_struct
from squadledger.llm.label_model import LabelModel
from squadledger.llm.labellers import (
    PROSE_LABELLERS,
    Labeller,
    apply_labellers,
    repeats_previous,
)
from squadledger.llm.tasks import make_text_udf
from squadledger.llm.words import Words, extend_hashes, hash_strings, run_starts
from squadledger.runtime.scratch import materialize, released_afterwards

# Vote patterns are collected to the driver, and n labellers can produce up to 3**n of them.
MAX_LABELLERS = 12

_FEATURE_BITS = 16
_TRAINING_ROWS_PER_TASK = 2_000

# A word's shape is a bitmask of the patterns it matches.
_SHAPE_PATTERNS = (
    r"\p{Ll}",
    r"^\p{Lu}",
    r"\p{Lu}{2}",
    r"\pN",
    r"[.!?]$",
    r"[^\pL\pM\pN.,]",
    r"[^\pL\pM\pN]{2}",
)


@dataclass(frozen=True)
class QualityModel:
    """A trained linear scorer and the estimated accuracy of each labeller, keyed by name."""

    accuracies: dict[str, float]
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = Words.of(texts)
        margins = (
            words.means(self.weights[_extract_features(words)].sum(axis=0))
            + self.intercept
        )
        return pa.array(
            np.where(words.counts > 0, np.exp(-np.logaddexp(0, -margins)), 0).round(6)
        )


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = PROSE_LABELLERS,
    sample_size: int = 10_000,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all rows, and the scorer on up to ``sample_size`` distinct texts.

    Labellers abstain on text that is null or has no words. If the input has no words at all, the
    scorer predicts 0.5 for any text that has words.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
    texts = documents.select(column(text_column).cast("string").alias("text"))
    label_model = _fit_label_model(texts, labellers)
    with released_afterwards():
        stratified = texts.withColumn("stratum", F.when(F.col("text") != "", "filled"))
        sample = sample_texts(stratified, sample_size)
        repartitioned = sample.repartition(
            math.ceil(sample_size / _TRAINING_ROWS_PER_TASK)
        )
        weights, intercept = _fit_scorer(
            _build_training_examples(repartitioned, labellers, label_model)
        )
    names = (labeller.name for labeller in labellers)
    return QualityModel(
        dict(zip(names, label_model.accuracies.tolist())), weights, intercept
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` for each row's full text and a ``keep`` flag based on ``threshold``.

    Text that is null or has no words scores 0. Rows, including duplicates, are scored independently
    without a shuffle. The added columns overwrite existing ones of the same name, and empty input
    returns no rows.
    """
    score = make_text_udf(documents.sparkSession, model.score, "double")(
        column(text_column)
    )
    scored = documents.select(
        row_struct(documents).alias("row"), score.alias("quality_score")
    )
    flagged = scored.withColumn("keep", F.col("quality_score") >= threshold)
    return unpack_row_struct(flagged, "quality_score", "keep")


def _fit_label_model(texts: DataFrame, labellers: Sequence[Labeller]) -> LabelModel:
    def encode_votes(batch: pa.Array) -> pa.Array:
        return pa.array(
            [votes.tobytes() for votes in apply_labellers(batch, labellers)],
            pa.binary(),
        )

    votes = make_text_udf(texts.sparkSession, encode_votes, "binary")(F.col("text"))
    histogram = sorted(
        texts.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.frombuffer(b"".join(votes for votes, _ in histogram), np.int8)
    counts = np.array([count for _, count in histogram], np.float64)
    return LabelModel.fit(patterns.reshape(len(histogram), len(labellers)), counts)


def _extract_features(words: Words) -> np.ndarray:
    """Return hashed features, one column per word: lowercase form, shape, shape bigram, repetition."""
    vocabulary_shapes = np.zeros(len(words.vocabulary), np.uint64)
    for pattern in _SHAPE_PATTERNS:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        vocabulary_shapes = 2 * vocabulary_shapes + matches.to_numpy(
            zero_copy_only=False
        )
    shapes = vocabulary_shapes[words.codes]
    previous_shapes = np.roll(shapes, 1)
    previous_shapes[run_starts(words.owners)] = 0
    values = np.vstack(
        [
            hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
            shapes,
            (previous_shapes << np.uint64(len(_SHAPE_PATTERNS))) + shapes,
            repeats_previous(words),
        ]
    )
    feature_types = np.arange(len(values), dtype=np.uint64)[:, None] << np.uint64(32)
    return (extend_hashes(feature_types, values) >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    )


def _build_training_examples(
    texts: DataFrame, labellers: Sequence[Labeller], model: LabelModel
) -> DataFrame:
    """Compute each text's ``posterior`` and sparse features (``indices`` and per-word ``rates``)."""

    def build_examples(batch: pa.Array) -> pa.Array:
        words = Words.of(batch)
        feature_keys = np.sort(
            (words.owners << _FEATURE_BITS) + _extract_features(words), axis=None
        )
        starts = run_starts(feature_keys)
        text_indices, feature_indices = np.divmod(
            feature_keys[starts], 2**_FEATURE_BITS
        )
        rates = np.diff(starts, append=len(feature_keys)) / words.counts[text_indices]
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        fields = {
            "posterior": pa.array(model.posterior(apply_labellers(batch, labellers))),
            "indices": pa.ListArray.from_arrays(offsets, feature_indices),
            "rates": pa.ListArray.from_arrays(offsets, rates),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "posterior double, indices array<bigint>, rates array<double>"
    example = make_text_udf(texts.sparkSession, build_examples, schema)(F.col("text"))
    return texts.select(example.alias("example")).select("example.*")


def _fit_scorer(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    Each example is expanded into two rows, one per class, weighted by that class's probability.
    """
    has_words = F.size("indices") > 0
    table = materialize(examples, usable=F.count_if(has_words))
    if not table.measures["usable"]:
        return np.zeros(2**_FEATURE_BITS), 0.0
    to_sparse_vector = F.udf(
        lambda indices, rates: SparseVector(2**_FEATURE_BITS, indices, rates),
        VectorUDT(),
    )
    class_weights = F.array(1 - F.col("posterior"), "posterior")
    training_data = (
        table.rows.filter(has_words)
        .select("posterior", to_sparse_vector("indices", "rates").alias("features"))
        .select("features", F.posexplode(class_weights).alias("label", "weight"))
    )
    # The L1 penalty prevents overfitting to the many rare words in the sample.
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=0.003,
        elasticNetParam=1.0,
        maxIter=20,
    )
    model = estimator.fit(training_data)
    return model.coefficients.toArray(), float(model.intercept)

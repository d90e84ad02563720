"""Test the label model on simulated votes, and the quality classifier against held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from squadledger.llm.documents import sample_texts
from squadledger.llm.label_model import LabelModel
from squadledger.llm.labellers import BAD, PROSE_LABELLERS, apply_labellers
from squadledger.llm.quality import score_quality, train_quality_model
from squadledger.llm.tables import Corpus
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import documents, random_text

# Synthetic article that the tests corrupt in several ways.
SAMPLE_ARTICLE = (
    "The visitors took the lead early in a match that few had expected them to win. After half "
    "time the home side pressed, and a header from a corner made it level. Both coaches were "
    "content with the draw."
)


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    return train_quality_model(
        Corpus(spark, large_sample_dir).documents, sample_size=2_000
    )


def test_em_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    coverage = np.array([0.9, 0.6, 1, 0.8, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < coverage
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.class_shares[1] == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy
    )


def test_multiple_labellers_flag_each_kind_of_low_quality_text():
    bad_texts = [
        SAMPLE_ARTICLE.replace(" ", "### "),
        SAMPLE_ARTICLE.replace(" ", " | "),
        SAMPLE_ARTICLE.upper(),
        "goal " * 40,
    ]
    votes = apply_labellers(pa.array([SAMPLE_ARTICLE, "", *bad_texts]), PROSE_LABELLERS)
    bad_vote_counts = (votes == BAD).sum(axis=1)
    assert bad_vote_counts[0] == 0
    assert not votes[1].any()
    assert bad_vote_counts[2:].min() >= 2


def test_classifier_agrees_with_held_out_labels(spark, large_sample_dir, model):
    scored_df = score_quality(Corpus(spark, large_sample_dir).documents, model)
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    confusion_matrix = row_multiset(
        scored_df.join(labels_df, "doc_id"), "quality", "keep"
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
    assert min(model.accuracies.values()) > 0.8


def test_edge_case_rows_are_scored_independently(spark, model):
    repetitive_text = f"{SAMPLE_ARTICLE} {'goal ' * 200_000}"
    rows = [
        (1, SAMPLE_ARTICLE),
        (1, SAMPLE_ARTICLE),
        (None, None),
        (2, " "),
        (3, repetitive_text),
    ]
    df = documents(spark, rows).withColumn("keep", F.lit("replaced"))
    scored_df = score_quality(df, model)
    assert scored_df.columns == [*df.columns[:-1], "quality_score", "keep"]
    assert row_multiset(scored_df, "doc_id", "keep") == Counter(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, SAMPLE_ARTICLE)]])
def test_handles_empty_or_single_class_training_data(spark, written_plans, rows):
    df = documents(spark, rows)
    scored_df = score_quality(df, train_quality_model(df))
    assert row_multiset(scored_df, "keep") == Counter(
        text == SAMPLE_ARTICLE for _, text in rows
    )
    assert "NestedLoop" not in " ".join(written_plans)


def test_sample_is_capped_per_stratum_and_deduplicated(spark):
    rng = random.Random(1)
    rows = [("many", random_text(rng, 8)) for _ in range(2_000)] + [
        ("copies", "same")
    ] * 2_000
    df = make_df(
        spark, "stratum string, text string", [*rows, (None, "x"), ("many", None)]
    )
    assert row_multiset(sample_texts(df, 200), "stratum") == Counter(many=200, copies=1)

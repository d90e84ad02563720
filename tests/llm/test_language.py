"""Test the CRF against path enumeration, and language identification on held-out synthetic text."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from squadledger.llm.crf import ChainModel, SequenceBatch
from squadledger.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from squadledger.llm.words import Words
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpora import documents, random_text, collect_records

SCHEMA = "doc_id bigint, text string, lang string"

# Three synthetic languages that have some syllables in common.
SYLLABLES = {
    "aa": "ka lo mi tu re an",
    "bb": "sch ung ei tz re an",
    "cc": "eau qué oi ç lo an",
}


def compute_path_probabilities(
    model: ChainModel, codes: np.ndarray
) -> dict[tuple, float]:
    def score_path(path: tuple) -> float:
        emission_score = sum(
            model.weights[label, code] for label, code in zip(path, codes)
        )
        return np.exp(
            emission_score + sum(model.transitions[step] for step in pairwise(path))
        )

    scores = {path: score_path(path) for path in product(range(3), repeat=len(codes))}
    return {path: score / sum(scores.values()) for path, score in scores.items()}


@pytest.fixture
def small_field() -> tuple[ChainModel, SequenceBatch]:
    rng = np.random.default_rng(1)
    words = Words.of(pa.array(["a b", "", "c a a b", "b", "b c c"]))
    vocab_ids = np.arange(len(words.vocabulary))
    crf = ChainModel(rng.normal(size=(3, len(vocab_ids))), rng.normal(size=(3, 3)))
    return crf, SequenceBatch(words, vocab_ids, vocab_ids)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, random_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, "kalo", None),
        *[rows[0]] * 200,
    ]
    return train_language_model(documents(spark, rows + edge_cases, SCHEMA))


def test_forward_backward_matches_sum_over_all_paths(small_field):
    crf, batch = small_field
    expected = np.zeros((len(batch.words.codes), 3))
    for start, end in pairwise(batch.words.offsets):
        for path, probability in compute_path_probabilities(
            crf, batch.words.codes[start:end]
        ).items():
            expected[np.arange(start, end), np.array(path, int)] += probability
    assert crf.marginals(batch) == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences(small_field):
    crf, batch = small_field
    labels = np.array([0, 1, 2, 2, 0, 1, 1, 0, 0, 2])

    def compute_log_likelihood() -> float:
        return sum(
            np.log(
                compute_path_probabilities(crf, batch.words.codes[start:end])[
                    tuple(labels[start:end])
                ]
            )
            for start, end in pairwise(batch.words.offsets)
        )

    baseline = compute_log_likelihood()
    gradients = crf.gradients(batch, labels)
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            params[index] -= 1e-6


def test_predicts_language_of_unseen_documents_ignoring_existing_labels(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 50
    rows = [
        (doc_id, random_text(rng, 10, SYLLABLES[lang]), "aa")
        for doc_id, lang in enumerate(languages)
    ]
    labelled_df = identify_languages(documents(spark, rows, SCHEMA), model)
    assert model.languages == tuple(SYLLABLES)
    assert row_multiset(labelled_df, "doc_id", "lang_pred") == Counter(
        enumerate(languages)
    )
    assert "Exchange" not in get_physical_plan(labelled_df)
    assert get_physical_plan(labelled_df).count("ArrowEvalPython") == 1


def test_detects_code_switching_and_resolves_ambiguous_words_from_context(model):
    text = "Kalomi tuka an mitu kare, 42 schungei tzung an eisch ungtz schei tzei!"
    (prediction,) = model.label(pa.array([text])).to_pylist()
    assert [tuple(span.values()) for span in prediction["spans"]] == [
        ("aa", 0, 5),
        ("bb", 5, 7),
    ]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "bb",
        pytest.approx(7 / 12, abs=0.05),
    )


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    rng = random.Random(3)
    long_text = f"{random_text(rng, 10_000, SYLLABLES['aa'])} {random_text(rng, 20_000, SYLLABLES['cc'])}"
    texts = [long_text, "sch" * 50_000, None, "", "12 3.4 — \u0301"]
    df = documents(spark, [(None, text, None) for text in texts], SCHEMA)
    predictions = {
        row["text"]: row for row in collect_records(identify_languages(df, model))
    }
    assert [predictions[text]["lang_pred"] for text in texts] == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    scores = [predictions[text]["score"] for text in texts]
    assert scores == pytest.approx([2 / 3, 1, 0, 0, 0], abs=0.02)


def test_filter_drops_other_languages_and_mixed_language_text(spark, model):
    rng = random.Random(4)
    monolingual_texts = [
        random_text(rng, 30, syllables) for syllables in SYLLABLES.values()
    ]
    df = documents(
        spark, enumerate([*monolingual_texts, " ".join(monolingual_texts), None])
    )
    assert row_multiset(filter_by_language(df, model), "doc_id") == Counter([0, 1, 2])
    assert row_multiset(filter_by_language(df, model, ["bb"])) == row_multiset(
        df.filter("doc_id = 1")
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    empty_model = train_language_model(empty_df)
    assert (
        row_multiset(identify_languages(empty_df, empty_model), "lang_pred")
        == Counter()
    )
    labelled_df = identify_languages(
        documents(spark, [(1, "kalo"), (2, None)]), empty_model
    )
    assert row_multiset(labelled_df, "lang_pred", "score") == Counter({("und", 0.0): 2})

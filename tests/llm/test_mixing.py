"""Test source mixing: per-source targets, exact truncation and the output documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadledger.llm.documents import word_count
from squadledger.llm.mixing import (
    MixRecipe,
    mix_documents,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.helpers import row_multiset, largest_task_share, get_physical_plan
from tests.llm.corpora import documents, random_text, collect_records

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixRecipe(round_robin_weights([1, 2, 3]))


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    counts = {"B": 1_500, "a": 3, "b": 130, "c": 400, "é": 190, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [
        (i, random_text(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "c"),
        (-2, " \t", "empty"),
        (None, "no id", "c"),
        base_rows[0],
        base_rows[0],
    ]
    return [*base_rows, *edge_cases, (-3, random_text(rng, 20_000), "B")]


def build_mix_plan(spark, rows, recipe=RECIPE):
    return plan_mix(documents(spark, rows, SCHEMA), recipe, word_count(F.col("text")))


def test_each_source_contributes_its_capped_target(spark, rows):
    plan = collect_records(build_mix_plan(spark, rows))
    sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for row in plan:
        assert row["size"] == len((row["text"] or "").split())
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_counts[row["source"]] += bool(
            row["size"] and row["taken"] % row["size"]
        )
    weights = {"B": 1, "a": 2, "b": 3, "c": 1, "empty": 2, "é": 3, None: 1}
    targets = compute_redistributed_targets(sizes, weights)
    assert len(plan) == len(rows)
    assert {row["source"]: row["source_size"] for row in plan} == sizes
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert max(truncated_counts.values()) == 1


def test_plan_is_independent_of_order_and_partitioning_and_avoids_skew(
    spark, rows, request
):
    expected = row_multiset(build_mix_plan(spark, rows), "doc_id", "taken")
    request.getfixturevalue("wide_shuffles")
    request.getfixturevalue("as_if_large")
    plan_df = build_mix_plan(spark, rows[::-1])
    assert row_multiset(plan_df, "doc_id", "taken") == expected
    assert largest_task_share(plan_df) < 0.15
    assert "Python" not in get_physical_plan(plan_df)


def test_mixed_word_counts_match_plan(spark, rows):
    df = documents(spark, rows, SCHEMA)
    mixed_df = mix_documents(df, RECIPE)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    actual_counts = Counter()
    planned_counts = Counter()
    for row in collect_records(mixed_df):
        assert text_by_id[row["doc_id"]].startswith(row["text"])
        actual_counts[row["doc_id"]] += len(row["text"].split())
    for row in collect_records(build_mix_plan(spark, rows)):
        planned_counts[row["doc_id"]] += row["taken"]
    assert mixed_df.columns == df.columns
    assert actual_counts == planned_counts


def test_truncates_last_epoch_at_word_boundary_and_excludes_unlisted_sources(spark):
    rows = [(1, " one\n two\tthree ", "kept"), (2, "four five", "other")]
    mixed_df = mix_documents(
        documents(spark, rows, SCHEMA), MixRecipe(named_weights({"kept": 1}))
    )
    assert row_multiset(mixed_df, "text") == Counter(
        [" one\n two\tthree ", " one\n two"]
    )


@pytest.mark.parametrize("few", [[], [(1, None, None)]])
def test_input_without_words_has_zero_targets(spark, few):
    assert row_multiset(build_mix_plan(spark, few), "target", "taken") == Counter(
        (0.0, 0) for _ in few
    )

"""Test the distributed algorithms against brute-force Python implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadledger.functions import spelling
from squadledger.operators import similarity
from squadledger.operators.asof import join_as_of
from squadledger.operators.graph import connected_components, page_rank
from squadledger.operators.quantiles import (
    interpolated_quantile,
    nearest_rank,
    rank_histogram,
)
from squadledger.operators.similarity import find_similar_texts
from tests.helpers import row_multiset, day, make_df


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_random_texts(seed: int, count: int) -> set[tuple[int, str]]:
    rng = random.Random(seed)
    suffixes = ("".join(rng.choices("ab🙂", k=rng.randrange(7))) for _ in range(count))
    return {
        (rng.randrange(2), rng.choice(["", "Maria da "]) + suffix)
        for suffix in suffixes
    }


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    infixes = {text for _, text in generate_random_texts(seed=8, count=40)} | {
        "",
        "a",
        "aa",
    }
    pairs = list(itertools.product(infixes, repeat=2))
    padded_cols = (
        F.concat(F.lit("🙂a" * 60), name, F.lit("aab")) for name in ("a", "b")
    )
    df = make_df(spark, "a string, b string", pairs)
    actual = row_multiset(
        df.withColumn("edits", spelling.edit_distance(*padded_cols, 3)).filter(
            "edits >= 0"
        )
    )
    assert actual == Counter(
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) < 4
    )


@pytest.mark.parametrize("crowd", [10, 10_000])
def test_similarity_self_join_matches_brute_force(spark, crowd):
    texts = generate_random_texts(seed=1, count=250)
    df = make_df(
        spark, "block int, text string", [*texts, *texts, (None, "a"), (0, None)]
    )
    actual = row_multiset(find_similar_texts(df, None, "text", ["block"], crowd=crowd))
    expected = [
        (block, frozenset((a, b)), edit_distance(a, b))
        for (block, a), (other_block, b) in itertools.combinations_with_replacement(
            texts, 2
        )
        if block == other_block and edit_distance(a, b) <= 2
    ]
    unordered_pairs = [
        (block, frozenset((a, b)), distance)
        for block, a, b, distance in actual.elements()
    ]
    assert Counter(unordered_pairs) == Counter(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_similarity_join_of_two_tables_matches_brute_force(spark, max_distance):
    left, right = (
        {text for _, text in generate_random_texts(seed, count=80)} for seed in (2, 3)
    )
    dfs = (
        make_df(spark, "text string", [(text,) for text in side])
        for side in (left, right)
    )
    actual = row_multiset(
        find_similar_texts(*dfs, "text", max_distance=max_distance, crowd=12)
    )
    pairs = ((a, b, edit_distance(a, b)) for a, b in itertools.product(left, right))
    assert actual == Counter(pair for pair in pairs if pair[2] <= max_distance)


def test_similarity_join_handles_many_long_texts_with_common_prefix_and_suffix(spark):
    infixes = {f"{i * 37:04}" for i in range(120)}
    prefix = "Maria da " * 300
    suffix = " e Silva" * 300
    df = make_df(
        spark, "text string", [(prefix + infix + suffix,) for infix in infixes]
    )
    pairs = itertools.combinations_with_replacement(infixes, 2)
    expected = Counter(
        distance for pair in pairs if (distance := edit_distance(*pair)) <= 2
    )
    assert (
        row_multiset(find_similar_texts(df, None, "text", crowd=50), "distance")
        == expected
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(4).sample(range(-500, 500), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle * 2),
        (900, 900),
        (901, None),
    ]
    roots = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    }
    actual = row_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    assert actual == dict.fromkeys(roots.items(), 1)


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    rng = random.Random(5)
    weights = np.zeros((12, 12))
    for _ in range(30):
        weights[rng.randrange(8), rng.randrange(10)] += 1
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(12, 1 / 12) for row in weights]
    )
    ranks = np.full(12, 1 / 12)
    for _ in range(4):
        ranks = 0.3 / 12 + 0.7 * ranks @ transitions
    ranked_df = page_rank(
        spark.range(12), make_df(spark, "a bigint, b bigint, w int", edges), 4, 0.7
    )
    assert [row.rank for row in sorted(ranked_df.collect())] == pytest.approx(
        list(ranks), rel=1e-12
    )


@pytest.mark.usefixtures("either_size")
def test_exact_quantiles(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice([1, 1, 2, None]), rng.randrange(-40, 40) / 4) for _ in range(400)
    ]
    rows += [(3, 7.0), (1, None)]
    values_by_group = defaultdict(list)
    for group, value in rows[:-1]:
        values_by_group[group].append(value)
    grouped = make_df(spark, "g int, v double", rows).groupBy("g", "v")
    ranked_df = rank_histogram(grouped.agg(F.count("v").alias("count")), ["g"], "v")
    actual = (
        ranked_df.groupBy("g")
        .agg(interpolated_quantile("v", 0.25), nearest_rank("v", 99))
        .collect()
    )
    assert {group: quantiles for group, *quantiles in actual} == {
        group: [
            np.quantile(values, 0.25),
            sorted(values)[math.ceil(len(values) * 99 / 100) - 1],
        ]
        for group, values in values_by_group.items()
    }


@pytest.mark.parametrize("version_count", [0, 40])
def test_as_of_join_selects_latest_effective_version(spark, version_count):
    rng = random.Random(7)

    def make_timestamped_rows(count: int, offsets: range) -> list:
        return [
            (i, day(1) + timedelta(hours=6 * rng.choice(offsets))) for i in range(count)
        ]

    versions = make_timestamped_rows(version_count, range(80))
    rows = make_timestamped_rows(300, range(-10, 100))
    joined_df = join_as_of(
        make_df(spark, "no int, at timestamp", rows),
        "at",
        make_df(spark, "version int, since timestamp", versions),
        "version",
        "since",
    )
    expected = [
        (
            row_id,
            max(
                ((valid_from, key) for key, valid_from in versions if valid_from <= ts),
                default=(0, None),
            )[1],
        )
        for row_id, ts in rows
    ]
    assert row_multiset(joined_df, "no", "version") == Counter(expected)


@pytest.mark.usefixtures("wide_shuffles")
def test_similarity_join_avoids_skew_for_many_short_texts(spark, monkeypatch):
    chars = [chr(code_point) for code_point in range(ord("A"), ord("A") + 45)]
    names = [("".join(pair),) for pair in itertools.product(chars, repeat=2)][:2_000]
    joined_dfs = []
    original_join = similarity.join_many_to_many

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(similarity, "join_many_to_many", join_spy)
    pairs_df = find_similar_texts(make_df(spark, "name string", names), None, "name")
    assert pairs_df.count() == math.comb(len(names) + 1, 2)
    partition_sizes = row_multiset(
        joined_dfs[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.25 * len(names) ** 2

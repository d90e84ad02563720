"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from squadledger.llm import jaccard
from squadledger.llm.documents import select_with_text_hash
from squadledger.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_links,
    near_duplicate_groups,
)
from squadledger.llm.overlap_join import choose_prefix_boundary
from squadledger.llm.shingles import shingle_sets
from tests.helpers import row_multiset
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_text,
    collect_records,
)

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    overlap = len(left & right)
    return overlap / max(len(left) + len(right) - overlap, 1)


def find_connected_components(sets: list[frozenset], threshold: float) -> list[int]:
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if labels[a] != labels[b] and jaccard_similarity(sets[a], sets[b]) >= threshold:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(400)]
    passage = random_text(rng, 60)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    corpus = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a\vb",
    ]
    corpus += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "x " * 50,
        "x " * 7,
    ]
    corpus += [" ".join(unique_words[:count]) for count in (5, 6, 7, 8, 33, 34, 44)]
    corpus += [
        " ".join(unique_words[start : start + 60]) for start in range(100, 300, 7)
    ]
    corpus += [f"{passage} {random_text(rng, rng.randint(1, 25))}" for _ in range(40)]
    corpus += [
        replace_random_words(rng, base_text, rng.randint(0, 8)) for _ in range(80)
    ]
    for _ in range(25):
        original = random_text(rng, rng.randint(5, 200))
        corpus += [
            original,
            *(replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(2)),
        ]
    rng.shuffle(corpus)
    return corpus


def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts):
    hashed = [
        set(shingle_set.shingles)
        for shingle_set in shingle_sets(pa.array(texts).fill_null(""), 5)
    ]
    expected = [shingles(text) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize(
    ("settings", "is_large"),
    [
        (JaccardSettings(), False),
        (JaccardSettings(boundary=8, crowded_list=3, hot_list=16), True),
    ],
)
def test_groups_match_brute_force_connected_components(
    spark, request, texts, settings, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    sets = [shingles(text) for text in texts]
    expected = Counter(
        (i, len(sets[i]), root, i == root)
        for i, root in enumerate(find_connected_components(sets, 0.75))
    )
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), settings)
    assert (
        row_multiset(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(boundary=0),
        JaccardSettings(boundary=256),
        JaccardSettings(threshold=0.5, shingle_words=2, boundary=4),
    ],
    ids=["all heavy", "all light", "low threshold"],
)
def test_finds_all_links_regardless_of_prefix_boundary(spark, texts, settings):
    sets = [shingles(text, settings.shingle_words) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    links = {
        (a, b): similarity
        for a, b in combinations(range(len(sets)), 2)
        if (similarity := jaccard_similarity(sets[a], sets[b])) >= settings.threshold
    }
    degrees = Counter(node for link in links for node in link)
    result = find_jaccard_links(documents(spark, enumerate(texts)), settings)
    assert row_multiset(result.pairs) == Counter(
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    )
    assert row_multiset(result.members) == Counter(
        (i, len(shingle_set), class_ids[i], degrees[i])
        for i, shingle_set in enumerate(sets)
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 84)
    near_duplicates = [
        replace_random_words(rng, original, rng.randint(1, 2)) for _ in range(1_000)
    ]
    unrelated = [
        f"{boilerplate} unique{i} {random_text(rng, 19)}" for i in range(1_000)
    ]
    pair_counts = []
    original_verified = jaccard._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(near_duplicates + unrelated))
    )
    assert row_multiset(groups_df, "component_id") == Counter(
        [0] * 1_000 + list(range(1_000, 2_000))
    )
    assert sum(pair_counts) < 2_000


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (9, f"{text} more"),
        (None, "alone"),
        (1, None),
    ]
    df = documents(spark, [*rows, (2, None)])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], *rows[4:], (2, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_has_no_links(spark, rows):
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert row_multiset(groups_df, "doc_id", "component_id") == Counter(
        (doc_id, doc_id) for doc_id, _ in rows
    )


def test_prefix_boundary_is_cost_crossover_between_subsets_and_scans():
    assert choose_prefix_boundary([(2, 100, 1e6), (3, 100, 1e6), (200, 100, 1e6)]) == 3
    assert choose_prefix_boundary([(2, 100, 200.0), (50, 10, 500.0)]) == 0
    assert choose_prefix_boundary([]) == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardSettings(threshold=0)


def test_index_is_independent_of_pass_count_and_fan_out(spark, texts):
    df = select_with_text_hash(documents(spark, enumerate(texts)), "doc_id", "text")
    single_pass_index = JaccardSettings(hot_list=16, index_passes=1).index
    multi_pass_index = JaccardSettings(hot_list=16, index_passes=3, fan_out=3).index
    members = single_pass_index.members(df)
    single_pass_sets, multi_pass_sets = (
        {
            row["set"]: row
            for row in collect_records(index.reduced_sets(df, members).rows)
        }
        for index in (single_pass_index, multi_pass_index)
    )
    assert single_pass_sets and single_pass_sets == multi_pass_sets

"""Tests for exact deduplication against a Python reference that groups by normalized text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from squadledger.llm import exact_dedup
from squadledger.llm.documents import select_with_text_hash
from squadledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import row_multiset, largest_task_share, get_physical_plan
from tests.llm.corpora import documents, random_text


def expected_dedup_results(texts: list[str | None]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    long_text = random_text(rng, 100_000)
    corpus = [None, "", " ", "\t\n", "a b", "a  b", "a\r\nb", " a b", "A b"]
    corpus += ["a\u00a0b", "é", "e\u0301"]
    corpus += [
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text}!",
        *["a common text"] * 1_000,
    ]
    corpus += [
        f"the same opening for many texts {rng.randrange(700)}" for _ in range(2_000)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.usefixtures("either_size")
def test_assigns_every_row_to_its_duplicate_group(spark, texts):
    result_df = find_exact_duplicates(documents(spark, enumerate(texts))).drop(
        "text_hash"
    )
    assert row_multiset(result_df) == expected_dedup_results(texts)


@pytest.mark.usefixtures("wide_shuffles")
def test_heavily_duplicated_texts_are_shuffled_once_without_skew(spark, texts):
    hashed_df = select_with_text_hash(
        documents(spark, enumerate(texts)), "doc_id", "text"
    )
    range_bounds = exact_dedup._sample_range_bounds(hashed_df)
    runs_df = exact_dedup._find_duplicate_runs(
        exact_dedup._with_sort_key(hashed_df), range_bounds
    )
    assert get_physical_plan(runs_df).count("Exchange") == 1
    assert "Python" not in get_physical_plan(runs_df)
    assert largest_task_share(runs_df) < 0.15


def test_keeps_one_row_per_group_with_identical_rows_and_null_ids(spark):
    rows = [
        (5, "x"),
        (5, "x"),
        (None, "x"),
        (5, "y y"),
        (5, "y  y"),
        (None, "z"),
        (None, "z"),
    ]
    docs_df = documents(spark, rows)
    assert row_multiset(
        find_exact_duplicates(docs_df).filter("kept"), "keep_id", "group_size"
    ) == Counter([(5, 3), (5, 2), (None, 2)])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id") == Counter([5, 5, None])


@pytest.mark.parametrize("few", [[], [None]])
def test_handles_tables_too_small_for_range_bounds(spark, few):
    result_df = find_exact_duplicates(documents(spark, enumerate(few))).drop(
        "text_hash"
    )
    assert row_multiset(result_df) == expected_dedup_results(few)

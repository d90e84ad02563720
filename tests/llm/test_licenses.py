"""Test detection of license notices embedded in synthetic text."""

import random
from collections import Counter

import pytest

from squadledger.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from squadledger.llm.licenses import BandingSettings, find_licenses
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpora import documents, random_text

LICENSE_TEXT = " ".join(f"term{i}" for i in range(42))
CUSTOM_TEMPLATES = [LicenseTemplate("House-1.0", "House", "proprietary", LICENSE_TEXT)]


@pytest.mark.usefixtures("either_size")
def test_detects_every_template_at_any_offset_without_false_positives(spark):
    rng = random.Random(1)
    positives = [
        (
            template,
            f"{random_text(rng, words_before)} {template.text.upper()}\n{random_text(rng, words_after)}",
        )
        for template in COMMON_TEMPLATES
        for words_before, words_after in ((0, 0), (1, 30), (2, 0), (33, 1))
    ]
    negatives = [(-i, random_text(rng, 200)) for i in range(1, 20)]
    matches_df = find_licenses(
        documents(spark, [*enumerate(text for _, text in positives), *negatives])
    )
    assert "Python" not in get_physical_plan(matches_df)
    assert row_multiset(matches_df) == Counter(
        (doc_id, template.license, template.terms, 1.0)
        for doc_id, (template, _) in enumerate(positives)
    )


@pytest.mark.parametrize(
    "banding", [BandingSettings(), BandingSettings(window=3, stride=2, rows=2)]
)
def test_containment_is_exact_and_limited_to_a_single_span(spark, banding):
    rng = random.Random(2)
    texts = [
        LICENSE_TEXT.replace("term20", "changed"),
        LICENSE_TEXT.replace("term20", "term20 two more"),
        LICENSE_TEXT.replace("term20", f"term20 {random_text(rng, 300)}"),
        LICENSE_TEXT[: len(LICENSE_TEXT) // 2],
        f"{random_text(rng, 100_000)} {LICENSE_TEXT}",
    ]
    matches_df = find_licenses(
        documents(spark, enumerate(texts)), CUSTOM_TEMPLATES, banding=banding
    )
    assert row_multiset(matches_df, "doc_id", "containment") == Counter(
        [(0, 37 / 40), (1, 38 / 40), (4, 1.0)]
    )


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark):
    text = "All rights reserved. Parts are released under the MIT License. All rights reserved."
    rows = [
        (1, text),
        (1, text),
        (None, "CC BY 4.0"),
        (2, None),
        (3, ""),
        (4, "all rights"),
    ]
    assert row_multiset(
        find_licenses(documents(spark, rows)), "doc_id", "license"
    ) == Counter([(1, "All-Rights-Reserved"), (1, "MIT"), (None, "CC-BY-4.0")])
    assert (
        row_multiset(find_licenses(documents(spark, []), CUSTOM_TEMPLATES)) == Counter()
    )


@pytest.mark.parametrize(
    "banding", [BandingSettings(), BandingSettings(window=8, rows=2, miss_chance=1e-6)]
)
def test_banding_meets_false_negative_bound(banding):
    assert banding.collision_chance(banding.least_similarity) >= 1 - banding.miss_chance


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("X", "X", "permissive", "Too short")]
        )

"""Test audit timestamps, deduplication, change detection and partition filtering."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from squadledger.operators import changes, partitions
from squadledger.operators.changes import find_candidate_matches, unseen_rows
from squadledger.operators.clean import deduplicate, stamp
from squadledger.operators.latest import max_row_per_key
from squadledger.operators.partitions import in_partitions, collect_partition_totals
from tests.helpers import row_multiset, day, make_df

SCHEMA = "`Skill Score` int, `club.name` string, name string"


def test_timestamp_is_constant_across_actions(spark):
    before = datetime.now(UTC)
    timestamped_df = stamp(spark.range(3))
    after = datetime.now(UTC)
    (updated_at,) = row_multiset(timestamped_df, "updated_at") | row_multiset(
        timestamped_df, "updated_at"
    )
    assert before <= updated_at <= after


@pytest.mark.parametrize(
    "at",
    [
        datetime(2025, 1, 2),
        datetime(2025, 1, 2, 5, tzinfo=timezone(timedelta(hours=5))),
    ],
)
def test_explicit_timestamp_is_independent_of_session_time_zone(spark, configure, at):
    configure("spark.sql.session.timeZone", "America/Lima")
    assert row_multiset(stamp(spark.range(1), at=at), "updated_at") == {day(2): 1}


def test_deduplicate_is_null_safe_and_keeps_one_intact_row(spark):
    df = make_df(
        spark, SCHEMA, [(None, "A", "z"), (None, "B", None), (1, None, None)] * 2
    )
    deduplicated_df = deduplicate(
        df, ignore=["club.name", "name", "absent"], count_as="copies"
    )
    assert row_multiset(deduplicated_df) == {
        (None, "B", None, 4): 1,
        (1, None, None, 2): 1,
    }
    assert row_multiset(deduplicate(deduplicate(df))) == dict.fromkeys(
        row_multiset(df), 1
    )


def test_ties_are_broken_by_code_point_with_null_lowest(spark):
    names = [None, "", "z", "\N{HALFWIDTH WHITE CIRCLE}", "🙂"]
    df = make_df(spark, SCHEMA, [(1, "A", name) for name in names] + [(1, None, "🙃")])
    assert row_multiset(max_row_per_key(df, ["Skill Score"], ["club.name"])) == {
        (1, "A", "🙂"): 1
    }


@pytest.mark.parametrize(
    ("null_safe", "repeated"), [(True, []), (False, [(None, "A", "Bo")])]
)
def test_null_safe_comparison_is_configurable(spark, null_safe, repeated):
    existing_df = make_df(
        spark, SCHEMA, [(1, "A", "Ana"), (None, "A", "Bo"), (2, "A", None)] * 2
    )
    changed_rows = [(2, "A", "Ana"), (2, "A", ""), (0, "A", "Bo")]
    batch_df = make_df(
        spark, SCHEMA, [(1, None, "Ana"), (None, "A", "Bo"), *changed_rows]
    )
    unseen_df = unseen_rows(batch_df, existing_df, ["club.name"], null_safe)
    assert unseen_df.columns == batch_df.columns
    assert row_multiset(unseen_df) == dict.fromkeys(changed_rows + repeated, 1)


def test_skipping_deduplication_does_not_affect_change_detection(spark):
    existing_df = make_df(spark, SCHEMA, [(1, "A", "Ana"), (None, None, None)] * 2)
    batch_df = make_df(
        spark, SCHEMA, [(1, "A", "Ana"), (None, None, None), (0, "", "")] * 2
    )
    assert row_multiset(unseen_rows(batch_df, existing_df, has_copies=False)) == {
        (0, "", ""): 2
    }


def test_rejects_ignoring_all_columns(spark):
    with pytest.raises(ValueError, match="no columns"):
        unseen_rows(spark.range(1), spark.range(1), ["id"])


def test_prefilters_existing_rows_only_for_small_batches(spark):
    existing_df = spark.range(1_000)
    batch_df = spark.range(995, 1_005)
    assert set(
        row_multiset(find_candidate_matches(existing_df, batch_df, ["id"], 10), "id")
    ) == set(range(995, 1_000))
    count_over_limit = changes.MAX_BROADCAST_FINGERPRINTS + 1
    assert (
        find_candidate_matches(existing_df, batch_df, ["id"], count_over_limit)
        is existing_df
    )


@pytest.mark.parametrize("wanted", [[], ["A"], [None], ["B", None]])
def test_partition_filter_supports_null_values(spark, wanted):
    df = make_df(spark, "place string", [("A",), ("B",), (None,)])
    assert set(row_multiset(in_partitions(df, "place", wanted), "place")) == set(wanted)


def test_rejects_high_cardinality_partition_column(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_PARTITIONS", 5)
    with pytest.raises(ValueError, match="coarser"):
        collect_partition_totals(spark.range(6), "id")

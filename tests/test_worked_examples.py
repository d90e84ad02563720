"""Small examples with hand-computed results that illustrate the history and data quality jobs."""

from datetime import date

import pytest

from squadledger.history.store_audit import (
    classify_changes,
    summarize_daily_loads,
    totals_by_load_day,
)
from squadledger.history.timelines import (
    build_change_log,
    forward_fill,
    find_reversions,
    build_version_history,
)
from squadledger.quality.drift import distribution_drift
from squadledger.quality.duplicates import (
    find_duplicate_registrations,
    resolve_identities,
    find_duplicate_players,
)
from squadledger.quality.suspects import (
    find_misspelt_clubs,
    find_unmapped_nationalities,
    find_wrong_unit_values,
)
from tests.helpers import row_multiset, day, feed, mapping, stored

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))


def make_row_for_date(snapshot_date: date, **overrides: object) -> dict:
    return {"snapshot_date": snapshot_date, **overrides}


@pytest.fixture
def career(spark):
    """Return a feed where Ana's score rises in March and reverts in May after an April absence."""
    monthly_rows = [
        make_row_for_date(JAN),
        make_row_for_date(FEB, market_value="€1000K"),
        make_row_for_date(MAR, score=81),
        make_row_for_date(MAY),
    ]
    return feed(spark, *monthly_rows, make_row_for_date(APR, player_id=None))


def test_history_closes_version_on_absence_and_opens_new_version_on_return(career):
    versions = row_multiset(
        build_version_history(career), "version_no", "score", "valid_from", "valid_to"
    )
    assert sorted(versions) == [
        (1, 80, JAN, MAR),
        (2, 81, MAR, APR),
        (3, 80, MAY, None),
    ]


def test_change_log_reports_change_type_and_changed_columns(career):
    changes = row_multiset(
        build_change_log(career), "snapshot_date", "change_type", "changed_columns"
    )
    assert sorted(changes) == [
        (MAR, "update", "score"),
        (APR, "delete", None),
        (MAY, "insert", None),
    ]


def test_detects_reversion_across_snapshot_gap(career):
    assert row_multiset(find_reversions(career)) == {(1, MAY, JAN, FEB): 1}


def test_forward_fill_uses_only_earlier_values_and_skips_club(spark):
    feed_df = feed(
        spark,
        make_row_for_date(JAN, age=None),
        make_row_for_date(FEB, score=None, salary="n/a", club=None),
    )
    assert row_multiset(
        forward_fill(feed_df), "age", "score", "salary", "club", "filled_columns"
    ) == {
        (None, 80, 1e4, "A", ""): 1,
        (25, 80, 1e4, None, "score,salary"): 1,
    }


def test_classifies_each_load_outcome(spark):
    overrides_by_outcome = {
        "unchanged": {},
        "club_only": {"club": "B"},
        "null_repeat": {"age": None},
        "updated": {"score": 81},
        "new": {"player_id": 2},
        "dropped": {"nationality": "Atlantis"},
    }
    stored_df = stored(spark, {}, {"age": None})
    classified_df = classify_changes(
        feed(spark, *overrides_by_outcome.values()), mapping(spark), stored_df
    )
    rows_by_outcome = {row.outcome: row.asDict() for row in classified_df.collect()}
    assert all(
        overrides.items() <= rows_by_outcome[outcome].items()
        for outcome, overrides in overrides_by_outcome.items()
    )


def test_corrected_outlier_does_not_cause_precision_loss_in_later_totals(spark):
    corrected_row = {"market_value": 1.0, "updated_at": day(2)}
    stored_df = stored(
        spark,
        {"market_value": 1e300},
        corrected_row,
        {"player_id": 2, "market_value": 0.5},
    )
    assert row_multiset(totals_by_load_day(stored_df), "players", "total_value") == {
        (2, 1e300): 1,
        (2, 1.5): 1,
    }


def test_daily_load_summary_distinguishes_duplicates_from_new_rows(spark):
    second_load = [{}, {"score": 81}, {"player_id": 2}]
    stored_df = stored(
        spark, {}, *(overrides | {"updated_at": day(2)} for overrides in second_load)
    )
    assert sorted(row_multiset(summarize_daily_loads(stored_df))) == [
        (day(1).date(), "Europe", 1, 0, 1),
        (day(2).date(), "Europe", 3, 1, 1),
    ]


def test_unit_change_causes_drift_only_in_affected_column(spark):
    feed_df = feed(
        spark,
        make_row_for_date(JAN),
        *[make_row_for_date(FEB, salary="€10")] * 3,
        make_row_for_date(FEB, salary="€20K")
    )
    drift_by_column = dict(
        distribution_drift(feed_df).select("column_name", "drift").collect()
    )
    assert drift_by_column.pop("salary") == 0.75
    assert set(drift_by_column.values()) == {0}


def test_classifies_duplicate_player_rows(spark):
    duplicate_rows = [
        make_row_for_date(JAN, salary="10000"),
        make_row_for_date(FEB, club=None),
        make_row_for_date(MAR, age=None, score=1),
    ]
    feed_df = feed(
        spark,
        make_row_for_date(JAN),
        make_row_for_date(FEB),
        make_row_for_date(MAR),
        make_row_for_date(APR),
        *duplicate_rows
    )
    assert sorted(
        row_multiset(
            find_duplicate_players(feed_df), "snapshot_date", "kind", "differing"
        )
    ) == [
        (JAN, "duplicate", ""),
        (FEB, "club_only", "club"),
        (MAR, "conflict", "age,score"),
    ]


def test_similar_names_match_only_within_same_snapshot_and_club(spark):
    other_players = [
        make_row_for_date(JAN, player_id=2, player_name="Anna"),
        make_row_for_date(FEB, player_id=3),
    ]
    feed_df = feed(
        spark,
        make_row_for_date(JAN),
        *other_players,
        make_row_for_date(JAN, player_id=4, club="B")
    )
    assert row_multiset(find_duplicate_registrations(feed_df)) == {(1, 2, 1, 1): 1}


def test_finds_all_pairs_when_many_ids_share_a_name(spark):
    similar_name_rows = [
        {"player_id": player_id, "player_name": "Ana" if player_id else "Anna"}
        for player_id in range(250)
    ]
    pairs = row_multiset(
        find_duplicate_registrations(feed(spark, *similar_name_rows)),
        "distance",
        "snapshots",
    )
    assert pairs == {(0, 1): 249 * 248 // 2, (1, 1): 249}


def test_resolves_identity_across_id_and_name_changes(spark):
    renamed_rows = (
        {"player_id": player_id, "player_name": "Ana Silva"} for player_id in (2, 3)
    )
    empty_name_rows = (
        {"player_id": player_id, "player_name": ""} for player_id in (3, 4)
    )
    groups_df = resolve_identities(
        feed(spark, {"player_id": 2}, *renamed_rows, *empty_name_rows),
        stored(spark, {}),
    )
    assert sorted(row_multiset(groups_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_flags_rare_club_spelling_but_not_similar_club_of_equal_size(spark):
    squad_rows = [
        {"player_id": None, "club": club} for club in ("Rovers A", "Rovers B")
    ] * 5
    club_by_month = {JAN: "Rovers A", FEB: "Rovrs A", MAR: "Rovers A", APR: "Rovers B"}
    feed_df = feed(
        spark,
        *squad_rows,
        *(make_row_for_date(month, club=club) for month, club in club_by_month.items())
    )
    assert row_multiset(find_misspelt_clubs(feed_df)) == {
        ("Rovrs A", 1, "Rovers A", 1, 2): 1
    }


def test_suggests_country_for_misspelt_nationality(spark):
    feed_df = feed(
        spark,
        *({"nationality": name} for name in (" PORTUGL", "Peru", "Atlantis", None))
    )
    suggestions = row_multiset(
        find_unmapped_nationalities(feed_df, mapping(spark)),
        "nationality",
        "suggested_country",
    )
    assert suggestions == {(" PORTUGL", "Portugal"): 1, ("Peru", None): 1}


def test_flags_outliers_only_beyond_100x_threshold(spark):
    values = [1e3, 1e4, 1e6, 1e6, 1e6, 1e8, 1e9, 0.0]
    outliers_df = find_wrong_unit_values(
        stored(spark, *({"market_value": value} for value in values))
    )
    assert row_multiset(outliers_df, "market_value", "direction") == {
        (1e3, "low"): 1,
        (1e9, "high"): 1,
    }

"""Verify reports on small synthetic datasets against hand-computed results."""

from collections.abc import Callable
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from squadledger.catalog import get_table_jobs
from squadledger.players import CSV_HEADER
from tests.helpers import row_multiset, day, feed, make_df, mapping, stored

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
HEADER = ",".join(CSV_HEADER)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., set]:
    def run_job(job_name: str, **tables: DataFrame) -> set:
        for table_name, df in {"country_continents": mapping(spark), **tables}.items():
            pq.write_table(df.toArrow(), tmp_path / f"{table_name}.parquet")
        result = row_multiset(get_table_jobs()[job_name](spark, str(tmp_path)))
        assert set(result.values()) == {1}
        return set(result)

    return run_job


@pytest.fixture
def squad(spark) -> DataFrame:
    """Return four players, plus an outdated row for player 1 and a row with a null player ID."""
    unmapped_overrides = {
        "nationality": None,
        "continent": "Unknown",
        "market_value": None,
        "salary": None,
    }
    return stored(
        spark,
        {"market_value": 999.0, "club": "Old", "continent": "Former"},
        {"market_value": 10.0, "salary": 1.0, "updated_at": day(2)},
        {
            "player_id": 2,
            "market_value": 30.0,
            "salary": 4.0,
            "score": None,
            "updated_at": day(2),
        },
        {
            "player_id": 3,
            "market_value": 10.0,
            "salary": 4.0,
            "age": 31,
            "score": 60,
            "club": "B",
        },
        {"player_id": 4, **unmapped_overrides},
        {"player_id": None, "updated_at": day(2)},
    )


@pytest.fixture
def responses(spark) -> DataFrame:
    response_rows = [
        (1, day(2), 200, '{"Portugal": "Europe", "Peru": null, "Mali": "Africa"}'),
        (2, day(3), 500, '{"Portugal": "Error"}'),
        (3, day(4), 200, '{"Portugal": null, "Peru": null, "Fiji": "Oceania"}'),
    ]
    schema = "fetch_id bigint, fetched_at timestamp, http_status int, body string"
    return make_df(spark, schema, response_rows)


@pytest.fixture
def csv_lines(spark) -> DataFrame:
    files = [
        [
            HEADER,
            "1,Ana,25,Peru,80,A,n/a,",
            "",
            HEADER,
            "2,Bo",
            ",,,,,,,,",
            "3,Cy,27.0,,,,,",
        ],
        [" "],
        ["Value,Salary,Wage,Value"],
        [f"{HEADER},Remark"],
        ["", HEADER],
    ]
    lines = [
        (file_id, *line)
        for file_id, file_lines in enumerate(files)
        for line in enumerate(file_lines, 1)
    ]
    return make_df(spark, "file_id bigint, line_no bigint, line_text string", lines)


def test_continent_rollup(run, squad):
    europe_stats = (3, 27.0, 70.0, 50 / 3, 50.0, 9.0)
    unknown_stats = (1, 25.0, 80.0, None, None, None)
    assert run("continent_rollup", stored_players=squad) == {
        ("nationality", "Europe", "Portugal", *europe_stats),
        ("nationality", "Unknown", None, *unknown_stats),
        ("continent", "Europe", None, *europe_stats),
        ("continent", "Unknown", None, *unknown_stats),
        ("total", None, None, 4, 26.5, 220 / 3, 50 / 3, 50.0, 9.0),
    }


def test_top_players_by_continent(run, squad):
    assert run("top_players_by_continent", stored_players=squad) == {
        ("Europe", 1, 2, "Ana", "A", 30.0, 0.6),
        ("Europe", 2, 1, "Ana", "A", 10.0, 0.2),
        ("Europe", 3, 3, "Ana", "B", 10.0, 0.2),
    }


def test_club_payroll(run, squad):
    assert run("club_payroll", stored_players=squad) == {
        ("A", 3, 1, 5.0, 40.0, 2.5, 2),
        ("B", 1, 1, 4.0, 10.0, 4.0, 3),
    }


def test_age_value_curve(run, squad):
    assert run("age_value_curve", stored_players=squad) == {
        ("Europe", 25, 2, 15.0, 20.0, 25.0, 80.0),
        ("Europe", 31, 1, 10.0, 10.0, 10.0, 60.0),
    }


def test_store_health_counts_one_file_per_load_day_regardless_of_writer_config(
    run, squad, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    assert run("store_health", stored_players=squad) == {
        ("Europe", 2, 4, 0, 0, "compact"),
        ("Former", 1, 1, 0, 1, "reassign"),
        ("Unknown", 1, 1, 0, 0, ""),
    }


def test_club_transfer_flows(spark, run):
    feed_df = feed(
        spark,
        {},
        {"snapshot_date": FEB, "club": None},
        {"snapshot_date": MAR, "club": "B", "market_value": "€2K"},
        {"player_id": 2},
        {"player_id": 2, "snapshot_date": FEB, "club": "Overruled"},
        {"player_id": 2, "snapshot_date": FEB, "club": "B", "received_at": day(2)},
        {"player_id": 2, "snapshot_date": MAR, "market_value": "n/a"},
    )
    assert run("club_transfer_flows", player_feed=feed_df) == {
        ("A", "B", 2, 2, 1_002_000.0, MAR),
        ("B", "A", 1, 1, None, MAR),
    }


def test_feed_store_reconcile(spark, run, squad):
    feed_df = feed(
        spark,
        {"snapshot_date": FEB, "market_value": "€10", "salary": "€1"},
        {"snapshot_date": FEB, "player_id": 2, "market_value": "€35"},
        {
            "snapshot_date": FEB,
            "player_id": 5,
            "market_value": "€7",
            "nationality": "Atlantis",
        },
        {"snapshot_date": JAN, "player_id": 3},
    )
    assert run("feed_store_reconcile", player_feed=feed_df, stored_players=squad) == {
        ("Europe", 0, 1, 1, 1, 45.0, 50.0),
        ("Unknown", 0, 1, 0, 0, 0.0, 0.0),
        (None, 1, 0, 0, 0, 7.0, 0.0),
    }


def test_lookup_changes(spark, run, responses):
    feed_df = feed(spark, {}, {}, {"nationality": "Mali"}, {"nationality": "fiji"})
    assert run("lookup_changes", player_feed=feed_df, lookup_responses=responses) == {
        (3, "Portugal", "remapped", "Europe", None, 2),
        (3, "Mali", "removed", "Africa", None, 1),
        (3, "Fiji", "added", None, "Oceania", 0),
    }


def test_asof_lookup_enrich(spark, run, responses):
    arrivals = ({"received_at": day(day_number)} for day_number in (1, 2, 3, 4))
    feed_df = feed(spark, *arrivals, {"nationality": "Mali", "received_at": day(5)})
    assert run(
        "asof_lookup_enrich", player_feed=feed_df, lookup_responses=responses
    ) == {
        (1, "Portugal", JAN, day(1), None, "Unknown"),
        (1, "Portugal", JAN, day(2), 1, "Europe"),
        (1, "Portugal", JAN, day(3), 1, "Europe"),
        (1, "Portugal", JAN, day(4), 3, None),
        (1, "Mali", JAN, day(5), 3, "Unknown"),
    }


def test_feed_column_profile(spark, run):
    clubs = ["b", "b", "B", "B", "", "   ", None, "😀😀"]
    feed_df = feed(spark, *({"club": club, "age": None} for club in clubs))
    profiles = run("feed_column_profile", player_feed=feed_df)
    assert len(profiles) == 8
    assert profiles > {
        (JAN, "club", 8, 1, 2, 5, 3, "B", 2),
        (JAN, "age", 8, 8, 0, 0, None, None, 0),
        (JAN, "score", 8, 0, 0, 1, 2, "80", 8),
    }


def test_money_format_audit(spark, run):
    values = ["€2M", "€1M", "€1M", "€950", "", "$5K", None]
    feed_df = feed(spark, *({"market_value": value} for value in values))
    assert run("money_format_audit", player_feed=feed_df) == {
        (JAN, "market_value", "millions", 3, 2, "€1M", 1e6, 2e6),
        (JAN, "market_value", "plain", 1, 1, "€950", 950.0, 950.0),
        (JAN, "market_value", "unreadable", 2, 2, "", None, None),
        (JAN, "market_value", "missing", 1, 0, None, None, None),
        (JAN, "salary", "thousands", 7, 1, "€10K", 1e4, 1e4),
    }


def test_snapshot_delivery_report(spark, run):
    feed_df = feed(
        spark,
        {"received_at": day(1) - timedelta(milliseconds=1)},
        {"received_at": day(9)},
        *[{"player_id": 2, "received_at": day(4)}] * 2,
        {"player_id": 3, "received_at": day(5)},
    )
    assert run("snapshot_delivery_report", player_feed=feed_df) == {
        (JAN, 5, 3, 1, 1, 259_200, 345_600, 345_600)
    }

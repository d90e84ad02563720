"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

import json
from collections.abc import Callable

import pytest

from squadledger.cli import main
from squadledger.players import CSV_HEADER
from tests.helpers import CONTINENTS, row_multiset, write_csv_files, feed

ROSTER_CSV_LINES = [
    ",".join(CSV_HEADER),
    "1,Ana,25,Portugal,80,A,€1M,€10K",
    "2,Bo,,Peru,70,B,€2M,€5K",
]


@pytest.fixture
def run(spark, tmp_path, capsys) -> Callable:
    """Run a command and assert its exit status. Arguments starting with ``/`` go under tmp_path."""
    (tmp_path / "map.json").write_text(json.dumps(CONTINENTS))
    (tmp_path / "new-map.json").write_text(json.dumps(CONTINENTS | {"Peru": "America"}))
    write_csv_files(tmp_path / "csv", ROSTER_CSV_LINES)
    feed_df = feed(spark, {}, {"player_id": 2, "salary": "€5k"})
    feed_df.write.parquet(str(tmp_path / "feed"))

    def run_command(command: str, status: int = 0) -> object:
        argv = [
            f"{tmp_path}{arg}" if arg.startswith("/") else arg
            for arg in command.split()
        ]
        assert main(argv) == status
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_store_lifecycle_commands(spark, run, tmp_path):
    write_csv_files(tmp_path / "csv", ["ID", "3"], first_number=2)
    assert run("check-csv --source /csv --output /checks") == {
        "ok": 1,
        "missing_required": 1,
    }
    load_cmd = (
        "load-csv --source /csv --mapping /map.json --target /store --refused /refused"
    )
    assert run(f"{load_cmd} --at 2025-01-01")["refused_files"] == 1
    counts = run(f"{load_cmd} --at 2025-01-02")
    assert counts["changed:Unknown"] == 1 and "changed:Europe" not in counts
    assert row_multiset(spark.read.parquet(str(tmp_path / "refused")), "file_id") == {
        2: 2
    }
    assert list(run("runs --target /store")["outcomes"].values()) == ["succeeded"] * 2

    findings = run("check-store --target /store --mapping /new-map.json")
    assert {finding["jobs_due"] for finding in findings} == {"", "compact,reassign"}
    reassignments = run("reassign --target /store --mapping /new-map.json")
    assert reassignments == [{"from": "Unknown", "to": "America", "moved": 2}]
    assert run("expire --target /store --archive /archive --keep-days 0") == {
        "archived": 1
    }
    assert run("compact --target /store") == {"rows_before": 2, "rows_after": 2}
    summary = run("roll-back --target /store --day 2025-01-01")
    assert {row["continent"]: row["players_gone"] for row in summary} == {
        "Europe": 1,
        "America": 0,
    }


def test_feed_load_commands(run):
    common_args = "--feed /feed --mapping /map.json --target"
    assert run(f"preview {common_args} /store")["changed:Europe"] == 2
    counts = run(f"load-feed {common_args} /store --quarantine /held")
    assert counts == {"read": 2, "quarantined": 1, "appended": 1}
    replay_counts = run("replay --quarantine /held --mapping /map.json --target /store")
    assert replay_counts["changed:Europe"] == 1
    backfilled = run(f"catch-up {common_args} /store")
    assert backfilled == [
        {"snapshot_date": "2025-01-01", "continent": "Europe", "appended": 1}
    ]
    assert "changed:Europe" not in run(f"load-feed {common_args} /store --rerunnable")
    assert run(f"upsert {common_args} /roster") == {"inserted": 2}
    assert run("history --feed /feed --target /history") == {"versions": 2}
    assert run("history --feed /feed --target /history --snapshot 2025-01-01") == {
        "versions": 2
    }


def test_load_and_migrate_with_alternative_schemas(run, tmp_path):
    load_args = "--source /csv --mapping /map.json --target"
    assert run(f"load-csv {load_args} /named --columns inferred")["changed:Europe"] == 1
    assert run("migrate --target /named --output /store") == {"Europe": 1, "Unknown": 1}
    assert "changed:Europe" not in run(f"load-csv {load_args} /store --columns open")
    settings = {
        "lookup_on": "Nationality",
        "lookup_into": "Origin",
        "partition_column": "Club",
    }
    (tmp_path / "spec.json").write_text(json.dumps(settings))
    assert (
        run(f"load-table {load_args} /clubs --spec /spec.json --file-format csv")[
            "changed:B"
        ]
        == 1
    )


@pytest.mark.parametrize(
    "line",
    [
        "stream-csv --source /csv --mapping /map.json --refused /refused",
        "stream-load --feed /feed --mapping /map.json",
        "stream-distinct --feed /feed",
        "stream-roster --feed /feed --mapping /map.json",
        "stream-arrivals --feed /feed --mapping /map.json",
        "stream-transfers --feed /feed --sightings /sightings",
    ],
    ids=lambda line: line.split()[0],
)
def test_stream_terminates_after_processing_available_data(run, line):
    assert run(f"{line} --target /table --checkpoint /checkpoint") == {"last_batch": 0}


def test_report_writes_output_and_refuses_to_overwrite(
    spark, run, tmp_path, awkward_dir
):
    command = f"report --job distinct_partitions --tables={awkward_dir} --output /out"
    assert run(f"{command} --file-format csv")["columns"] == ["continent"]
    run(command, status=1)
    assert "007" in row_multiset(
        spark.read.csv(str(tmp_path / "out"), header=True), "continent"
    )


def test_failed_command_returns_nonzero_exit_status(run, tmp_path):
    run("load-csv --source /missing --mapping /map.json --target /store", status=1)
    run(
        "load-feed --feed /feed --mapping /map.json --target /store --strict-money",
        status=1,
    )
    assert not (tmp_path / "store").exists()
    with pytest.raises(SystemExit):
        main(["compact", "--target", " "])

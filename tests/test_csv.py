"""Tests for reading and loading incoming CSV files. The malformed lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from squadledger.plans.open_schema import load_open_csv
from squadledger.players import CSV_HEADER
from squadledger.quality.csv_checks import infer_types
from squadledger.sources.store import ParquetStore
from tests.helpers import CONTINENTS, row_multiset, day, write_csv_files, stored

HEADER = ",".join(CSV_HEADER)
SAMPLE_ROW = "1,Ana,25,Portugal,80,A,€1M,€10K"


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def mapping_file(tmp_path) -> str:
    (tmp_path / "continents.json").write_text(json.dumps(CONTINENTS))
    return str(tmp_path / "continents.json")


def test_open_schema_load_handles_schema_drift(spark, tmp_path, mapping_file, root):
    store = ParquetStore(spark, root, "continent")
    store.append(stored(spark, {}))
    first_dir = write_csv_files(
        tmp_path / "first",
        [HEADER, SAMPLE_ROW, HEADER],
        [
            f"{HEADER},Height (m.),Signed,Continent",
            *[f"{SAMPLE_ROW},1.8,2024-02-29,EU"] * 2,
        ],
        ["ID,Name", "9,No money"],
    )
    report = load_open_csv(spark, first_dir, mapping_file, root, day(2))
    added_columns = {"height_m": "double", "signed": "date", "csv_continent": "string"}
    assert (report.added_columns, row_multiset(report.refused_files, "file_id")) == (
        added_columns,
        {3: 1},
    )
    assert row_multiset(report.load.appended_rows, *added_columns) == {
        (1.8, date(2024, 2, 29), "EU"): 1
    }

    drifted_lines = [
        "Nationality,Value,Wage,Age,Height (m.),Caps",
        "Atlantis,€1M,€1K,27.0,tall,3,x",
    ]
    report = load_open_csv(
        spark,
        write_csv_files(tmp_path / "second", drifted_lines),
        mapping_file,
        root,
        day(3),
    )
    (row,) = report.load.appended_rows.collect()
    assert (row.age, row.height_m, row.caps, row.continent) == (27, None, 3, None)
    assert row.salary == 1000.0
    assert json.loads(row.rescued) == {"height_m": "tall", "_surplus": "x"}

    assert (
        load_open_csv(spark, first_dir, mapping_file, root, day(4)).load.rows_appended
        == 0
    )
    assert row_multiset(store.read(), "height_m", "caps") == {
        (None, None): 1,
        (1.8, None): 1,
        (None, 3): 1,
    }

"""Small synthetic tables with many ties, nulls, duplicates and malformed values.

Values are drawn from short lists, so rows collide in every way that the jobs handle.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from squadledger.players import CSV_HEADER, FEED_SCHEMA, PLAYER_COLUMNS, STORE_SCHEMA

CONTINENTS = {
    "Aria": "North Rim",
    "Arie": "007",
    "Côte d'Or": "Île/Mer",
    "Borvia, Free": "100%41",
    "Atlantis": None,
    "Unused": "Void",
}
SNAPSHOTS = [
    date(1969, 12, 31),
    date(2024, 2, 1),
    date(2024, 2, 2),
    date(2024, 3, 31),
    date(2024, 6, 1),
]
AMOUNTS = {
    "€1M": 1e6,
    "€1000K": 1e6,
    "€8.2M": 8.2 * 1e6,
    "€8200K": 8.2e6,
    "€ 5K": 5e3,
    "€-2K": -2e3,
    "€-0": 0.0,
    "€3": 3.0,
    "9e9": 9e9,
    "n/a": None,
    "": None,
    "€1M ": None,
    None: None,
}
CHOICES = {
    "player_name": [
        "Ana",
        "Anna",
        "ana",
        "Bo",
        "Béa 🙂",
        "Béa ￮",
        'Cy "C", Jr',
        "",
        " ",
        None,
    ],
    "age": [17, 25, 25, 124, None],
    "nationality": ["Aria", *list(CONTINENTS)[:-1], " ARIO", "", None],
    "score": [60, 61, 999, None],
    "club": ["Rovers", "Rovers", "United", "Unattached", "", None],
    "market_value": list(AMOUNTS),
    "salary": list(AMOUNTS),
}
HOT_ID = 2**40
IDS = [*range(-2, 25), *[HOT_ID] * 12, None, None]
DELAYS = [
    timedelta(microseconds=-1),
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=45),
]
LAST_LOAD = datetime(2023, 12, 4, 23, 59, 59, 999999, UTC)
LOAD_TIMES = [
    LAST_LOAD - timedelta(hours=hours)
    for hours in (0, 23, 24, 180 * 24, 181 * 24, 300 * 24)
]


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write the six tables to ``output_dir``. If ``empty``, the player tables have no rows."""
    rng = random.Random(seed)
    players = [
        {"player_id": player_id} | {name: rng.choice(CHOICES[name]) for name in CHOICES}
        for player_id in ([] if empty else IDS)
    ]
    timestamp_type = pa.timestamp("us", "UTC")
    tables = {
        "player_feed": (_make_feed(players, rng), to_arrow_schema(FEED_SCHEMA)),
        "stored_players": (_stored(players, rng), to_arrow_schema(STORE_SCHEMA)),
        "player_csv_lines": (
            [] if empty else _make_csv_lines(players, rng),
            pa.schema(
                {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
            ),
        ),
        "country_continents": (
            [
                {"country": country, "continent": name}
                for country, name in CONTINENTS.items()
            ],
            pa.schema({"country": pa.string(), "continent": pa.string()}),
        ),
        "erasure_requests": (
            [
                {"player_id": id_, "requested_at": LAST_LOAD}
                for id_ in [*IDS[::4], None, -9] * 2
            ],
            pa.schema({"player_id": pa.int64(), "requested_at": timestamp_type}),
        ),
        "lookup_responses": (
            _make_responses(),
            pa.schema(
                {
                    "fetch_id": pa.int64(),
                    "fetched_at": timestamp_type,
                    "http_status": pa.int32(),
                    "body": pa.string(),
                }
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_variant(player: dict, rng: random.Random) -> dict:
    changed_fields = rng.sample([*CHOICES, "club", "club"], rng.choice([0, 0, 1, 2]))
    return player | {name: rng.choice(CHOICES[name]) for name in changed_fields}


def _make_feed(players: list[dict], rng: random.Random) -> list[dict]:
    renumbered = [
        player | {"player_id": 100 + i} for i, player in enumerate(players[:10])
    ]
    return [
        _make_variant(player, rng)
        | {"snapshot_date": snapshot_date}
        | {
            "received_at": datetime.combine(snapshot_date, time(), UTC)
            + rng.choice(DELAYS)
        }
        for snapshot_date in SNAPSHOTS
        for player in players[3:] + renumbered
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]


def _stored(players: list[dict], rng: random.Random) -> list[dict]:
    rows = []
    for player in players:
        for loaded_at in rng.choices(LOAD_TIMES, k=rng.randrange(7)):
            row = _make_variant(player, rng)
            continent = CONTINENTS.get(row["nationality"], "Unknown") or "Sunken"
            row |= {name: AMOUNTS[row[name]] for name in ("market_value", "salary")}
            continent = rng.choice([continent] * 5 + ["Former"])
            row |= {"continent": continent, "updated_at": loaded_at}
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_csv_lines(players: list[dict], rng: random.Random) -> list[dict]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '\\"') + '"' if "," in text else text

    def make_line(header: list[str]) -> str:
        player = _make_variant(rng.choice(players), rng)
        values = {
            name: player[field] for name, field in zip(CSV_HEADER, PLAYER_COLUMNS)
        }
        on_loan = rng.choice(["TRUE", "false"])
        values |= {"Signed": "2024-02-29", "Loan": on_loan, "H. (m)": "1e0"}
        fields = ("" if values[name] is None else str(values[name]) for name in header)
        return ",".join(map(quote_field, fields))

    def make_file(header: list[str]) -> list[str]:
        return [",".join(header), *(make_line(header) for _ in range(12))]

    standard_header = list(CSV_HEADER)
    header_line = ",".join(standard_header)
    malformed_lines = [
        *("", "   ", "\t", ",,,,,,,", "7", header_line, header_line, "# no comment"),
        '+7,"",27.0,Aria,78+2,"",€1M,€1K,',
        "9223372036854775808,Big,2147483648,Aria, 5,Rovers,€1M,€1K",
    ]
    files = [
        make_file(standard_header) + malformed_lines,
        ["\N{BYTE ORDER MARK}" + header_line, *make_file(standard_header)],
        ["\N{BYTE ORDER MARK}", " ", *make_file(standard_header[::-1])],
        make_file([*standard_header, "Signed", "Loan", "H. (m)", "Age"]),
        make_file([name for name in standard_header if name != "Club"]),
        make_file(standard_header[:3]),
        [header_line],
        [" "],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, start=-1)
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_responses() -> list[dict]:
    full_body = json.dumps(CONTINENTS)
    arrival_time = datetime(2024, 2, 4, tzinfo=UTC)
    responses = [
        (9, datetime(2024, 1, 1, tzinfo=UTC), 200, full_body),
        (1, arrival_time, 200, '{"Aria": "Lost"}'),
        (2, arrival_time, 399, '{"Aria": "First",\n"Arie": "007", "Aria": null}\n'),
        (3, arrival_time + timedelta(days=1, microseconds=1), 200, "{}"),
        (4, datetime(2024, 4, 1, tzinfo=UTC), 200, full_body),
        (5, datetime(2024, 4, 2, tzinfo=UTC), 400, '{"Aria": "Error"}'),
        (6, datetime(2024, 4, 3, tzinfo=UTC), 200, full_body[:-1]),
        (7, datetime(2024, 4, 4, tzinfo=UTC), 200, f"[{full_body}]"),
        (8, datetime(2024, 4, 5, tzinfo=UTC), None, full_body),
    ]
    return [
        dict(zip(("fetch_id", "fetched_at", "http_status", "body"), row))
        for row in responses
    ]

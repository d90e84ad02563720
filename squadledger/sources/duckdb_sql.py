"""DuckDB reference queries for the sources and sinks, used to verify results in tests."""

from squadledger.operators.duckdb_sql import ENRICHED_FEED

STANDARD_HEADER = (
    "['ID', 'Name', 'Age', 'Nationality', 'Skill Score', 'Club', 'Value', 'Salary']"
)


def fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields."""
    return rf"""[
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ]"""


def text_field(name: str) -> str:
    """Return SQL that extracts a field by header name, yielding null if missing or empty."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


def integer_field(name: str, sql_type: str) -> str:
    """Return SQL that parses the named field as an integer, yielding null if missing or invalid."""
    return (
        f"TRY_CAST(regexp_extract({text_field(name)}, '^[+-]?[0-9]+$') AS {sql_type})"
    )


_NON_BLANK_LINES = """(
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM (
        SELECT file_id, line_no,
               CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id)
                         AND starts_with(line_text, chr(65279))
                    THEN line_text[2:] ELSE line_text END AS line_text
        FROM player_csv_lines
    ) WHERE trim(line_text, ' ') <> ''
)"""

HEADERS = f"""(
    SELECT file_id, line_text AS header_text, {fields("line_text")} AS header
    FROM {_NON_BLANK_LINES} WHERE place = 1
)"""

DATA_LINES = f"""(
    SELECT *, {fields("line_text")} AS fields
    FROM {_NON_BLANK_LINES} JOIN {HEADERS} USING (file_id) WHERE place > 1
)"""

CSV_PLAYERS_SQL = f"""
SELECT file_id, {integer_field("ID", "BIGINT")} AS player_id, {text_field("Name")} AS player_name,
       {integer_field("Age", "INT")} AS age, {text_field("Nationality")} AS nationality,
       {integer_field("Skill Score", "INT")} AS score, {text_field("Club")} AS club,
       {text_field("Value")} AS market_value, {text_field("Salary")} AS salary
FROM {DATA_LINES}
"""

STANDARD_CSV_PLAYERS = (
    f"({CSV_PLAYERS_SQL} WHERE list_sort(header) = list_sort({STANDARD_HEADER}))"
)

USABLE_RESPONSES = """(
    SELECT fetch_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM lookup_responses WHERE http_status < 400 AND json_type(document) = 'OBJECT'
)"""

RESPONSE_MAPPINGS_SQL = f"""
SELECT fetch_id, entry.key AS country, entry.value ->> '$' AS continent
FROM {USABLE_RESPONSES}, json_each(document) entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY fetch_id, entry.key)
"""

AFFECTED_STORED_ROWS_SQL = f"""
SELECT * FROM stored_players WHERE continent IN (SELECT continent FROM {ENRICHED_FEED})
"""

ALL_STORED_ROWS_SQL = "SELECT * FROM stored_players"

NEWEST_SNAPSHOT_SQL = """
SELECT * FROM player_feed WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_feed)
"""

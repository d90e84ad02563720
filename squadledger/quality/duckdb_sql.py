"""Brute-force DuckDB SQL reference implementations of the quality checks, used by tests."""

from squadledger.history.duckdb_sql import CLUB_MOVES
from squadledger.operators.duckdb_sql import (
    PLAYER_COLUMNS_SQL,
    SNAPSHOT_START,
    parse_money_sql,
    with_continent,
    with_parsed_money,
)
from squadledger.players import PLAYER_ATTRIBUTES, PLAYER_COLUMNS
from squadledger.sources.duckdb_sql import (
    DATA_LINES,
    HEADERS,
    STANDARD_HEADER,
    integer_field,
    text_field,
)


def _edit_distance(left: str, right: str) -> str:
    """Build SQL for the Levenshtein distance in code points.

    DuckDB counts bytes, so each character is first mapped to a single byte.
    """
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    encoded = (
        f"translate({text}, {alphabet}, {ascii_chars})" for text in (left, right)
    )
    return f"levenshtein({', '.join(encoded)})::INT"


def _is_bad_integer(name: str, sql_type: str) -> str:
    return (
        f"({text_field(name)} IS NOT NULL AND {integer_field(name, sql_type)} IS NULL)"
    )


FILE_VERDICTS_SQL = f"""
WITH files AS (
    SELECT file_id, header,
           [name FOR name IN {STANDARD_HEADER} IF NOT coalesce(name IN header, false)] AS missing,
           list_filter(header, lambda name, place:
               name NOT IN {STANDARD_HEADER} OR list_position(header, name) < place) AS extra,
           (SELECT count(*) FROM {DATA_LINES} d WHERE d.file_id = f.file_id) AS data_lines
    FROM (SELECT DISTINCT file_id FROM player_csv_lines) f LEFT JOIN {HEADERS} USING (file_id)
)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN list_has_any(missing, ['Nationality', 'Value', 'Salary']) THEN 'missing_required'
            WHEN len(missing) + len(extra) > 0 THEN 'schema_drift'
            WHEN data_lines = 0 THEN 'no_rows' ELSE 'ok' END AS verdict,
       coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(extra, '|'), '') AS extra_columns, data_lines
FROM files
"""

MALFORMED_LINES_SQL = f"""
SELECT file_id, line_no, line_text,
       CASE WHEN line_text = header_text THEN 'repeated_header'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN {_is_bad_integer("ID", "BIGINT")} OR {_is_bad_integer("Age", "INT")}
                 OR {_is_bad_integer("Skill Score", "INT")} THEN 'bad_integer' END AS reason
FROM {DATA_LINES} WHERE reason IS NOT NULL
"""

INFERRED_TYPES_SQL = rf"""
WITH declared AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM {HEADERS}
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM {DATA_LINES} WHERE line_text <> header_text
)
SELECT file_id, declared.column_no, column_name, count(cell) AS filled,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(cell ~ '^[+-]?\d+$' AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(cell ~ '^[+-]?\d+$' AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
                 THEN 'bigint'
            WHEN bool_and(cell ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN 'double'
            WHEN bool_and(cell ~ '^\d\d\d\d-\d\d-\d\d$' AND TRY_CAST(cell AS DATE) IS NOT NULL)
                 THEN 'date'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN (FROM cells WHERE cell <> '') USING (file_id, column_no)
GROUP BY file_id, declared.column_no, column_name
"""

_CELLS = " UNION ALL ".join(
    f"SELECT snapshot_date, '{name}' AS column_name, {name}::VARCHAR AS cell FROM player_feed"
    for name in PLAYER_COLUMNS
)
COUNTED_CELLS = f"""(
    SELECT *, count(cell) OVER (PARTITION BY snapshot_date, column_name, cell) AS uses
    FROM ({_CELLS})
)"""

COLUMN_PROFILE_SQL = f"""
SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length, first(cell ORDER BY uses DESC, cell) AS top_value,
       max(uses) AS top_count
FROM {COUNTED_CELLS} GROUP BY ALL
"""

MONEY_FORMATS_SQL = f"""
SELECT snapshot_date, column_name,
       CASE WHEN cell IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable'
            WHEN cell LIKE '%M' THEN 'millions' WHEN cell LIKE '%K' THEN 'thousands'
            ELSE 'plain' END AS money_form,
       count(*) AS row_count, count(DISTINCT cell) AS spellings,
       first(cell ORDER BY uses DESC, cell) AS top_spelling,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT *, {parse_money_sql("cell")} AS amount FROM {COUNTED_CELLS})
WHERE column_name IN ('market_value', 'salary') GROUP BY ALL
"""

DELIVERY_DELAYS_SQL = f"""
WITH records AS (
    SELECT snapshot_date, count(*) AS copies, count(DISTINCT received_at) AS arrivals,
           floor((epoch_us(min(received_at)) - epoch_us({SNAPSHOT_START})) / 1e6)::BIGINT AS delay
    FROM player_feed GROUP BY snapshot_date, {PLAYER_COLUMNS_SQL}
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY snapshot_date) AS n
    FROM records
)
SELECT snapshot_date, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
       count(*) FILTER (arrivals > 1) AS resent_records,
       count(*) FILTER (delay > 259200) AS late_records,
       max(delay) FILTER (place = (n + 1) // 2) AS median_delay,
       max(delay) FILTER (place = (99 * n + 99) // 100) AS p99_delay, max(delay) AS max_delay
FROM placed GROUP BY snapshot_date
"""

DISTRIBUTION_DRIFT_SQL = f"""
WITH cells AS (
    SELECT snapshot_date AS day, column_name,
           CASE WHEN cell IS NULL OR column_name NOT IN ('market_value', 'salary') THEN cell
                WHEN amount > 0 THEN '1e' || floor(log10(amount))::BIGINT
                WHEN amount <= 0 THEN 'not positive' ELSE 'unreadable' END AS value
    FROM (SELECT *, {parse_money_sql("cell")} AS amount FROM ({_CELLS}))
    WHERE column_name NOT IN ('player_id', 'player_name')
), steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER dates AS previous,
           lag(count(*)) OVER dates AS previous_rows, count(*) AS row_count
    FROM player_feed GROUP BY snapshot_date WINDOW dates AS (ORDER BY snapshot_date)
), shifts AS (
    SELECT snapshot_date, column_name, previous_rows, row_count, value,
           count(*) FILTER (day = snapshot_date) / row_count
           - count(*) FILTER (day = previous) / previous_rows AS shift
    FROM steps JOIN cells ON day BETWEEN previous AND snapshot_date
    GROUP BY snapshot_date, column_name, previous_rows, row_count, value
)
SELECT snapshot_date, column_name, previous_rows, row_count, sum(abs(shift)) / 2 AS drift,
       first(value ORDER BY abs(shift) DESC, value NULLS FIRST) AS top_value,
       first(shift ORDER BY abs(shift) DESC, value NULLS FIRST) AS top_shift
FROM shifts GROUP BY ALL
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in PLAYER_ATTRIBUTES
)

DUPLICATE_PLAYERS_SQL = f"""
SELECT snapshot_date, player_id, count(*) AS row_count, count(DISTINCT ({PLAYER_COLUMNS_SQL})) AS variants,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing,
       CASE differing WHEN '' THEN 'duplicate' WHEN 'club' THEN 'club_only'
            ELSE 'conflict' END AS kind
FROM {with_parsed_money("player_feed")} WHERE player_id IS NOT NULL
GROUP BY snapshot_date, player_id HAVING count(*) > 1
"""

SIMILARLY_NAMED_IDS_SQL = f"""
SELECT player_id_a, player_id_b, min(edits) AS distance, count(DISTINCT snapshot_date) AS snapshots
FROM (
    SELECT a.player_id AS player_id_a, b.player_id AS player_id_b, snapshot_date,
           {_edit_distance("a.player_name", "b.player_name")} AS edits
    FROM player_feed a JOIN player_feed b USING (snapshot_date, nationality, club, age)
    WHERE a.player_id < b.player_id AND a.player_name <> '' AND b.player_name <> ''
    GROUP BY ALL
) WHERE edits <= 2 GROUP BY ALL
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE listings AS (
    SELECT player_id, player_name, nationality, age FROM player_feed WHERE player_id IS NOT NULL
    UNION
    SELECT player_id, player_name, nationality, age FROM stored_players WHERE player_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.player_id AS here, b.player_id AS there
    FROM listings a JOIN listings b USING (player_name, nationality, age)
    WHERE player_name <> '' AND nationality <> ''
), reached(player_id, other) AS (
    SELECT player_id, player_id FROM listings
    UNION
    SELECT player_id, there FROM reached JOIN links ON other = here
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS group_size
FROM (SELECT player_id, min(other) AS person_id FROM reached GROUP BY player_id)
"""

UNMAPPED_NATIONALITIES_SQL = f"""
WITH unlisted AS (
    SELECT nationality, count(*) AS row_count, count(DISTINCT player_id) AS players
    FROM player_feed ANTI JOIN country_continents ON nationality = country
    WHERE nationality IS NOT NULL GROUP BY nationality
), nearest AS (
    SELECT nationality, country AS suggested_country, continent AS suggested_continent,
           {_edit_distance("lower(trim(nationality, ' '))", "lower(trim(country, ' '))")}
           AS distance
    FROM unlisted, country_continents WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY nationality ORDER BY distance, country) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (nationality)
"""

MISSPELT_CLUBS_SQL = f"""
WITH sizes AS (SELECT club, count(*) AS row_count FROM player_feed GROUP BY club),
ends AS (
    SELECT unnest([from_club, to_club]) AS here, unnest([to_club, from_club]) AS there
    FROM {CLUB_MOVES}
), pairs AS (SELECT here, there, count(*) AS false_moves FROM ends GROUP BY ALL)
SELECT here AS club, rare.row_count, there AS suggested_club,
       {_edit_distance("here", "there")} AS distance, false_moves
FROM pairs JOIN sizes rare ON rare.club = here JOIN sizes common ON common.club = there
WHERE distance <= 2 AND common.row_count >= 5 * rare.row_count
QUALIFY row_number() OVER (PARTITION BY here ORDER BY false_moves DESC, there) = 1
"""

WRONG_UNIT_VALUES_SQL = """
SELECT player_id, score, market_value, updated_at, count(*) OVER peers AS peer_rows,
       quantile_disc(market_value, 0.5) OVER peers AS peer_median,
       CASE WHEN market_value > 100 * peer_median THEN 'high'
            WHEN market_value * 100 < peer_median THEN 'low' END AS direction
FROM stored_players WHERE score IS NOT NULL AND market_value > 0
WINDOW peers AS (PARTITION BY score) QUALIFY direction IS NOT NULL
"""

# Omits the findings that depend on the physical file layout.
STORE_FINDINGS_SQL = f"""
SELECT folder AS continent, count(DISTINCT timezone('UTC', updated_at)::DATE) AS files,
       count(*) AS row_count, count(*) - count(DISTINCT ({PLAYER_COLUMNS_SQL})) AS repeated_rows,
       count(*) FILTER (continent <> folder) AS misplaced_rows,
       concat_ws(',',
           if(repeated_rows > 0.01 * row_count OR files > 1 AND row_count < 100000 * files,
              'compact', NULL),
           if(misplaced_rows > 0, 'reassign', NULL)) AS jobs_due
FROM {with_continent("(SELECT * RENAME (continent AS folder) FROM stored_players)")} GROUP BY folder
"""

"""DuckDB SQL reference implementations of the history jobs, used to verify results in tests."""

from squadledger.operators.duckdb_sql import (
    CLEAN_FEED,
    PLAYER_COLUMNS_SQL,
    VERSION_COLUMNS_SQL,
    null_safe_equals,
    with_continent,
    with_parsed_money,
)
from squadledger.players import PLAYER_ATTRIBUTES
from squadledger.sources.duckdb_sql import (
    NEWEST_SNAPSHOT_SQL,
    RESPONSE_MAPPINGS_SQL,
    USABLE_RESPONSES,
)


def latest_per_key_sql(relation: str, key: str, order_by: str) -> str:
    """Build a subquery for the latest row per key by ``order_by``, excluding null player IDs."""
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    return f"""(SELECT * FROM {relation} WHERE player_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1)"""


_STORED_ORDER = f"updated_at, {PLAYER_COLUMNS_SQL}, continent"
_FEED_ORDER = f"snapshot_date, received_at, {PLAYER_COLUMNS_SQL}"

ROSTER = latest_per_key_sql("stored_players", "player_id", _STORED_ORDER)
LATEST_FEED_ROWS = with_parsed_money(
    with_continent(latest_per_key_sql("player_feed", "player_id", _FEED_ORDER))
)
SNAPSHOT_ROWS = with_parsed_money(
    latest_per_key_sql("player_feed", "player_id, snapshot_date", _FEED_ORDER)
)

_SNAPSHOTS = """(
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS step
    FROM (SELECT DISTINCT snapshot_date FROM player_feed)
)"""

CURRENT_ROSTER_SQL = f"""
SELECT * FROM {ROSTER} JOIN (
    SELECT player_id, count(*) AS stored_rows, min(updated_at) AS first_stored_at
    FROM stored_players GROUP BY player_id
) USING (player_id)
"""

VERSION_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY {PLAYER_COLUMNS_SQL} ORDER BY step) AS island
    FROM {SNAPSHOT_ROWS} JOIN {_SNAPSHOTS} USING (snapshot_date)
), versions AS (
    SELECT {PLAYER_COLUMNS_SQL}, min(snapshot_date) AS valid_from, max(step) + 1 AS step
    FROM islands GROUP BY {PLAYER_COLUMNS_SQL}, island
)
SELECT {PLAYER_COLUMNS_SQL},
       (row_number() OVER (PARTITION BY player_id ORDER BY valid_from))::INT AS version_no,
       valid_from, snapshot_date AS valid_to
FROM versions LEFT JOIN {_SNAPSHOTS} USING (step)
"""

_CHANGED = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in PLAYER_ATTRIBUTES
)

CHANGE_LOG_SQL = f"""
WITH counted AS (SELECT * FROM {SNAPSHOT_ROWS} JOIN {_SNAPSHOTS} USING (snapshot_date)),
compared AS (
    SELECT coalesce(b.step, a.step + 1) AS step, coalesce(a.player_id, b.player_id) AS player_id,
           CASE WHEN a.step IS NULL THEN 'insert' WHEN b.step IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED}) END AS changed_columns,
           a.market_value AS old_value, b.market_value AS new_value
    FROM counted a FULL JOIN counted b ON a.player_id = b.player_id AND a.step + 1 = b.step
)
SELECT snapshot_date, player_id, change_type, changed_columns, old_value, new_value
FROM compared JOIN {_SNAPSHOTS} USING (step) WHERE step > 1 AND changed_columns IS DISTINCT FROM ''
"""

_ATTRIBUTE_COLUMNS = "player_name, age, nationality, score, market_value, salary"

REVERSIONS_SQL = f"""
WITH counted AS {SNAPSHOT_ROWS}
SELECT b.player_id, b.snapshot_date,
       min(a.snapshot_date) FILTER ({null_safe_equals("a", "b", _ATTRIBUTE_COLUMNS)}) AS first_seen,
       max(a.snapshot_date) FILTER ({null_safe_equals("a", "b", _ATTRIBUTE_COLUMNS)}) AS last_seen
FROM counted a JOIN counted b ON a.player_id = b.player_id AND a.snapshot_date < b.snapshot_date
GROUP BY b.player_id, b.snapshot_date HAVING last_seen < max(a.snapshot_date)
"""

_LAST_KNOWN = {
    name: f"arg_max({name}, snapshot_date) OVER so_far"
    for name in _ATTRIBUTE_COLUMNS.split(", ")
}
_FORWARD_FILL_EXPRS = ", ".join(
    f"{expr} AS {name}" for name, expr in _LAST_KNOWN.items()
)
_FILLED_COLUMN_LABELS = ", ".join(
    f"CASE WHEN r.{name} IS NULL AND count(r.{name}) OVER so_far > 0 THEN '{name}' END"
    for name in _LAST_KNOWN
)

FILLED_GAPS_SQL = f"""
SELECT * EXCLUDE (received_at) REPLACE ({_FORWARD_FILL_EXPRS}), concat_ws(',', {_FILLED_COLUMN_LABELS}) AS filled_columns
FROM {SNAPSHOT_ROWS} r WINDOW so_far AS (PARTITION BY player_id ORDER BY snapshot_date)
"""

CLUB_MOVES = f"""(
    SELECT player_id, snapshot_date, lag(snapshot_date) OVER timeline AS previous_date,
           lag(club) OVER timeline AS from_club, club AS to_club, market_value
    FROM {SNAPSHOT_ROWS} WHERE club IS NOT NULL
    WINDOW timeline AS (PARTITION BY player_id ORDER BY snapshot_date)
    QUALIFY from_club <> to_club
)"""

_HAS_NULL = " OR ".join(f"{name} IS NULL" for name in VERSION_COLUMNS_SQL.split(", "))

LOAD_OUTCOMES_SQL = f"""
SELECT {PLAYER_COLUMNS_SQL}, continent,
       CASE WHEN continent IS NULL THEN 'dropped'
            WHEN twin AND ({_HAS_NULL}) THEN 'null_repeat'
            WHEN identical THEN 'unchanged'
            WHEN twin THEN 'club_only'
            WHEN player_id IN (SELECT player_id FROM stored_players) THEN 'updated'
            ELSE 'new' END AS outcome
FROM (
    SELECT *, EXISTS (FROM stored_players s WHERE {null_safe_equals("s", "b", VERSION_COLUMNS_SQL)}) AS twin,
           EXISTS (FROM stored_players s WHERE {null_safe_equals("s", "b", VERSION_COLUMNS_SQL + ", club")}) AS identical
    FROM (SELECT DISTINCT {PLAYER_COLUMNS_SQL}, continent FROM {CLEAN_FEED}) b
)
"""

_LATEST_SNAPSHOT_ROWS = with_parsed_money(
    with_continent(
        latest_per_key_sql(f"({NEWEST_SNAPSHOT_SQL})", "player_id", _FEED_ORDER)
    )
)

RECONCILIATION_SQL = f"""
SELECT CASE WHEN f.player_id IS NULL THEN s.continent ELSE f.continent END AS continent,
       count(*) FILTER (s.player_id IS NULL) AS only_feed,
       count(*) FILTER (f.player_id IS NULL) AS only_store,
       count(*) FILTER ({null_safe_equals("f", "s", PLAYER_COLUMNS_SQL)}) AS same,
       count(*) FILTER (f.player_id = s.player_id AND NOT ({null_safe_equals("f", "s", PLAYER_COLUMNS_SQL)})) AS stale,
       coalesce(sum(f.market_value), 0) AS feed_value,
       coalesce(sum(s.market_value), 0) AS store_value
FROM {_LATEST_SNAPSHOT_ROWS} f FULL JOIN {ROSTER} s ON f.player_id = s.player_id GROUP BY 1
"""

_ROWS_BY_LOAD_DAY = """(
    SELECT * FROM stored_players
    JOIN (SELECT DISTINCT timezone('UTC', updated_at)::DATE AS load_day FROM stored_players)
    ON timezone('UTC', updated_at)::DATE <= load_day
)"""

TOTALS_BY_LOAD_DAY_SQL = f"""
SELECT load_day, continent, count(*) AS players, count(market_value) AS valued_players,
       sum(market_value) AS total_value, sum(salary) AS total_salary
FROM {latest_per_key_sql(_ROWS_BY_LOAD_DAY, "player_id, load_day", _STORED_ORDER)} GROUP BY ALL
"""

LOAD_LEDGER_SQL = f"""
SELECT timezone('UTC', updated_at)::DATE AS load_day, continent, count(*) AS rows_appended,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(player_id) FILTER (row_no = 1) AS new_players
FROM (
    SELECT *, row_number() OVER (PARTITION BY {PLAYER_COLUMNS_SQL}, continent ORDER BY updated_at) AS copy_no,
           row_number() OVER (PARTITION BY player_id ORDER BY updated_at, continent) AS row_no
    FROM stored_players
) GROUP BY ALL
"""

CONTINENTS_AT_ARRIVAL_SQL = f"""
SELECT player_id, nationality, snapshot_date, received_at, r.fetch_id,
       CASE WHEN country IS NULL THEN 'Unknown' ELSE continent END AS continent
FROM player_feed
ASOF LEFT JOIN (SELECT fetched_at, max(fetch_id) AS fetch_id FROM {USABLE_RESPONSES} GROUP BY 1) r
ON received_at >= fetched_at
LEFT JOIN ({RESPONSE_MAPPINGS_SQL}) m ON m.fetch_id = r.fetch_id AND country = nationality
"""

MAPPING_CHANGES_SQL = f"""
WITH steps AS (
    SELECT fetch_id, row_number() OVER (ORDER BY fetched_at, fetch_id) AS step
    FROM {USABLE_RESPONSES}
), entries AS (SELECT * FROM ({RESPONSE_MAPPINGS_SQL}) JOIN steps USING (fetch_id)),
changes AS (
    SELECT coalesce(b.step, a.step + 1) AS step, coalesce(a.country, b.country) AS country,
           CASE WHEN a.step IS NULL THEN 'added' WHEN b.step IS NULL THEN 'removed'
                WHEN a.continent IS DISTINCT FROM b.continent THEN 'remapped' END AS change_type,
           a.continent AS old_continent, b.continent AS new_continent
    FROM entries a FULL JOIN entries b ON a.country = b.country AND a.step + 1 = b.step
)
SELECT fetch_id, country, change_type, old_continent, new_continent,
       (SELECT count(*) FROM player_feed WHERE nationality = country) AS feed_rows
FROM changes JOIN steps USING (step) WHERE step > 1 AND change_type IS NOT NULL
"""

WAREHOUSE_FACTS_SQL = f"""
SELECT snapshot_date, {PLAYER_COLUMNS_SQL}, continent,
       min(snapshot_date) OVER (PARTITION BY club) AS club_first_seen
FROM {with_continent(SNAPSHOT_ROWS)}
"""

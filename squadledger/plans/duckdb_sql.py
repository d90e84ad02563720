"""DuckDB reference queries that give tests the expected output of load and maintenance jobs."""

from squadledger.history.duckdb_sql import LATEST_FEED_ROWS, ROSTER
from squadledger.operators.duckdb_sql import (
    CLEAN_FEED,
    ENRICHED_FEED,
    PLAYER_COLUMNS_SQL,
    SNAPSHOT_START,
    VERSION_COLUMNS_SQL,
    parse_money_sql,
    null_safe_equals,
    with_parsed_money,
)
from squadledger.sources.duckdb_sql import (
    RESPONSE_MAPPINGS_SQL,
    STANDARD_CSV_PLAYERS,
    USABLE_RESPONSES,
)

_LOAD_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at"
_BATCH = f"(SELECT DISTINCT {PLAYER_COLUMNS_SQL}, continent FROM {CLEAN_FEED})"


def _anti_join_store(batch: str) -> str:
    return f"""SELECT * FROM {batch} ANTI JOIN stored_players USING ({VERSION_COLUMNS_SQL})
               WHERE continent IS NOT NULL"""


def _union_with_store(query: str) -> str:
    return (
        f"SELECT * FROM stored_players UNION ALL SELECT *, {_LOAD_TIME} FROM ({query})"
    )


def _repaired_money(expr: str) -> str:
    amount = f"rtrim(replace(replace({expr}, 'â‚¬', ''), '€', ''))"
    return f"""coalesce({parse_money_sql(expr)}, CASE
        WHEN {amount} ~ '^[1-9][0-9]?[0-9]?(,[0-9][0-9][0-9])+$' THEN replace({amount}, ',', '')::DOUBLE
        WHEN {amount} LIKE '%B' THEN TRY_CAST(replace({amount}, 'B', 'e9') AS DOUBLE)
        ELSE {parse_money_sql(f"upper({amount})")} END)"""


PREPARED_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {PLAYER_COLUMNS_SQL}, continent, {SNAPSHOT_START} AS updated_at FROM {CLEAN_FEED}
"""

NEW_ROWS_SQL = _anti_join_store(_BATCH)

NULL_SAFE_NEW_ROWS_SQL = f"""
SELECT * FROM {_BATCH} b ANTI JOIN stored_players s ON {null_safe_equals("b", "s", VERSION_COLUMNS_SQL)}
"""

STAGE_COUNTS_SQL = f"""
SELECT unnest(['read', 'enriched', 'stamped']) AS stage, count(*) AS row_count FROM player_feed
UNION ALL SELECT 'deduplicated', count(*) FROM {_BATCH}
UNION ALL SELECT 'existing:' || continent, count(*) FROM stored_players
          WHERE continent IN (SELECT continent FROM {_BATCH}) GROUP BY continent
UNION ALL SELECT 'changed:' || continent, count(*) FROM ({NEW_ROWS_SQL}) GROUP BY continent
"""

FIRST_STORE_SQL = f"SELECT *, {_LOAD_TIME} FROM {_BATCH} WHERE continent IS NOT NULL"

LOADED_STORE_SQL = _union_with_store(NEW_ROWS_SQL)

NULL_SAFE_LOADED_STORE_SQL = _union_with_store(NULL_SAFE_NEW_ROWS_SQL)

_CSV_BATCH = f"""(
    SELECT DISTINCT {PLAYER_COLUMNS_SQL},
           CASE WHEN country IS NULL THEN 'Unknown' ELSE continent END AS continent
    FROM {with_parsed_money(STANDARD_CSV_PLAYERS)} LEFT JOIN (
        SELECT * FROM ({RESPONSE_MAPPINGS_SQL}) WHERE fetch_id = (
            SELECT fetch_id FROM {USABLE_RESPONSES} ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
    ) ON nationality = country
)"""

CSV_LOADED_STORE_SQL = _union_with_store(_anti_join_store(_CSV_BATCH))

BACKFILLED_STORE_SQL = f"""
WITH prepared AS ({PREPARED_SNAPSHOTS_SQL})
SELECT * FROM stored_players
UNION ALL
SELECT * FROM ({_anti_join_store("prepared")}) later ANTI JOIN prepared earlier
ON earlier.updated_at < later.updated_at
   AND {" AND ".join(f"earlier.{name} = later.{name}" for name in VERSION_COLUMNS_SQL.split(", "))}
"""

QUARANTINED_ROWS_SQL = f"""
SELECT * EXCLUDE (continent), concat_ws(',',
    CASE WHEN market_value IS NOT NULL AND {parse_money_sql("market_value")} IS NULL THEN 'bad_value' END,
    CASE WHEN salary IS NOT NULL AND {parse_money_sql("salary")} IS NULL THEN 'bad_salary' END,
    CASE WHEN continent IS NULL THEN 'null_continent' END) AS reasons
FROM {ENRICHED_FEED} WHERE reasons <> ''
"""

REPLAYED_ROWS_SQL = f"""
WITH checked AS (
    SELECT f.* REPLACE ({_repaired_money("f.market_value")} AS market_value,
                        {_repaired_money("f.salary")} AS salary),
           list_count([f.market_value, f.salary]) AS texts,
           list_count([{parse_money_sql("f.market_value")}, {parse_money_sql("f.salary")}]) AS readable
    FROM {ENRICHED_FEED} f WHERE continent IS NOT NULL
), loaded AS (
    SELECT {VERSION_COLUMNS_SQL} FROM stored_players UNION SELECT {VERSION_COLUMNS_SQL} FROM checked WHERE readable = texts
)
SELECT DISTINCT {PLAYER_COLUMNS_SQL}, continent, TIMESTAMPTZ '2025-01-02 00:00:00+00' AS updated_at
FROM checked b ANTI JOIN loaded s ON {null_safe_equals("b", "s", VERSION_COLUMNS_SQL)}
WHERE readable < texts AND list_count([market_value, salary]) = texts
"""

MERGED_ROSTER_SQL = f"""
WITH roster AS {ROSTER}, incoming AS (SELECT {PLAYER_COLUMNS_SQL}, continent FROM {LATEST_FEED_ROWS}),
changed AS (SELECT * FROM incoming EXCEPT SELECT {PLAYER_COLUMNS_SQL}, continent FROM roster)
SELECT *, {_LOAD_TIME},
       if(player_id IN (SELECT player_id FROM roster), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, if(player_id IN (SELECT player_id FROM incoming), 'unchanged', 'kept')
FROM roster ANTI JOIN changed USING (player_id)
"""

COMPACTED_STORE_SQL = f"""
SELECT {PLAYER_COLUMNS_SQL}, continent, max(updated_at) AS updated_at FROM stored_players GROUP BY ALL
"""

REASSIGNED_STORE_SQL = f"""
SELECT {PLAYER_COLUMNS_SQL}, if(country IS NULL, 'Unknown', coalesce(m.continent, s.continent)) AS continent,
       updated_at
FROM stored_players s LEFT JOIN country_continents m ON nationality = country
"""

ROLLBACK_EFFECTS_SQL = """
WITH dated AS (SELECT *, timezone('UTC', updated_at)::DATE AS load_day FROM stored_players),
judged AS (SELECT *, load_day = max(load_day) OVER () AS removed FROM dated),
traced AS (SELECT *, bool_and(removed) OVER (PARTITION BY player_id) AS gone FROM judged)
SELECT continent, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_left,
       count(DISTINCT player_id) FILTER (removed AND NOT gone) AS players_restored,
       count(DISTINCT player_id) FILTER (gone) AS players_gone
FROM traced GROUP BY continent
"""

RETAINED_STORE_SQL = """
SELECT * FROM stored_players old WHERE NOT EXISTS (
    FROM stored_players newer
    WHERE newer.player_id = old.player_id AND newer.updated_at > old.updated_at
      AND newer.updated_at <= (SELECT max(updated_at) FROM stored_players) - to_hours(180 * 24)
)
"""

ROWS_LEFT_AFTER_ERASURE_SQL = f"""
WITH retained AS ({RETAINED_STORE_SQL}), held AS (
    SELECT 'store' AS held_in, * FROM retained
    UNION ALL
    SELECT 'archive', * FROM (FROM stored_players EXCEPT ALL FROM retained)
    UNION ALL BY NAME
    SELECT 'quarantine' AS held_in, * RENAME (market_value AS value_text, salary AS salary_text)
    FROM ({QUARANTINED_ROWS_SQL})
)
SELECT * FROM held ANTI JOIN erasure_requests USING (player_id)
"""

MIRROR_CHANGES_SQL = f"""
WITH later AS ({REASSIGNED_STORE_SQL}), earlier AS (
    FROM stored_players
    QUALIFY timezone('UTC', updated_at)::DATE < max(timezone('UTC', updated_at)::DATE) OVER ()
), sides AS (
    SELECT 'added' AS side, * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT 'held', * FROM later
)
SELECT continent, count(*) FILTER (side = 'added') AS rows_added,
       count(*) FILTER (side = 'removed') AS rows_removed,
       count(*) FILTER (side = 'held') AS rows_after,
       count(DISTINCT player_id) FILTER (side = 'held') AS players,
       sum(market_value) FILTER (side = 'held') AS total_value,
       max(updated_at) FILTER (side = 'held') AS last_updated_at
FROM sides GROUP BY continent
"""

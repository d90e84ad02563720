"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from squadledger.history.duckdb_sql import CLUB_MOVES, LATEST_FEED_ROWS
from squadledger.operators.duckdb_sql import (
    CLEAN_FEED,
    ENRICHED_FEED,
    PLAYER_COLUMNS_SQL,
    SNAPSHOT_START,
    VERSION_COLUMNS_SQL,
    parse_money_sql,
    with_continent,
    with_parsed_money,
)
from squadledger.sources.duckdb_sql import STANDARD_CSV_PLAYERS

INGESTED_ROWS_SQL = (
    f"SELECT DISTINCT * FROM {with_parsed_money(with_continent(STANDARD_CSV_PLAYERS))}"
)

# The next two queries omit columns that depend on which duplicate arrives first.
NEW_VERSIONS_SQL = f"""
SELECT {VERSION_COLUMNS_SQL} FROM {CLEAN_FEED} WHERE continent IS NOT NULL
EXCEPT SELECT {VERSION_COLUMNS_SQL} FROM stored_players
"""

DISTINCT_SNAPSHOT_ROWS_SQL = f"""
SELECT DISTINCT {PLAYER_COLUMNS_SQL}, snapshot_date FROM {with_parsed_money("player_feed")}
"""

LIVE_ROSTER_SQL = f"""
SELECT {PLAYER_COLUMNS_SQL}, continent, snapshot_date, received_at, rows_seen FROM {LATEST_FEED_ROWS}
JOIN (SELECT player_id, count(*) AS rows_seen FROM player_feed GROUP BY player_id) USING (player_id)
"""

HOURLY_ARRIVALS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start, continent,
       count(*) AS row_count,
       count(*) FILTER (received_at > {SNAPSHOT_START} + to_hours(72)) AS late_rows,
       count(*) FILTER (market_value IS NOT NULL AND {parse_money_sql("market_value")} IS NULL
                        OR salary IS NOT NULL AND {parse_money_sql("salary")} IS NULL) AS bad_money_rows,
       sum({parse_money_sql("market_value")}) AS total_value
FROM {ENRICHED_FEED} GROUP BY ALL
"""

CLUB_CHANGES_SQL = f"SELECT * EXCLUDE (market_value) FROM {CLUB_MOVES}"

"""DuckDB reference SQL for the load steps. Tests compare the Spark results against it."""

PLAYER_COLUMNS_SQL = (
    "player_id, player_name, age, nationality, score, club, market_value, salary"
)
VERSION_COLUMNS_SQL = (
    "player_id, player_name, age, nationality, score, market_value, salary, continent"
)
SNAPSHOT_START = "timezone('UTC', snapshot_date::TIMESTAMP)"


def parse_money_sql(text: str) -> str:
    """Build a SQL expression that parses a money string into an amount."""

    def parse_number(strip_chars: str) -> str:
        pattern = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
        digits = (
            f"regexp_extract(translate({text}, '{strip_chars}', ''), '{pattern}', 1)"
        )
        return f"TRY_CAST({digits} AS DOUBLE)"

    return f"""(CASE right({text}, 1) WHEN 'M' THEN {parse_number("€M")} * 1000000
                                      WHEN 'K' THEN {parse_number("€K")} * 1000
                                      ELSE {parse_number("€")} END + 0)"""


def null_safe_equals(left: str, right: str, col_names: str) -> str:
    """Build a null-safe equality condition between two relations on comma-separated columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in col_names.split(", ")
    )


def with_parsed_money(relation: str) -> str:
    """Build a subquery that parses both money columns."""
    return f"""(SELECT * REPLACE ({parse_money_sql("market_value")} AS market_value,
                                  {parse_money_sql("salary")} AS salary)
                FROM {relation})"""


def with_continent(relation: str) -> str:
    """Build a subquery that adds the continent for each nationality."""
    return f"""(SELECT r.*, CASE WHEN country IS NULL THEN 'Unknown' ELSE continent END AS continent
                FROM {relation} r LEFT JOIN country_continents ON nationality = country)"""


ENRICHED_FEED = with_continent("player_feed")
CLEAN_FEED = with_parsed_money(ENRICHED_FEED)

FEED_CONTINENTS_SQL = f"""
SELECT player_id, player_name, nationality, snapshot_date, continent FROM {ENRICHED_FEED}
"""

CONTRACT_STATUS_SQL = """
SELECT player_id, snapshot_date, club,
       CASE WHEN club = 'Unattached' THEN 'free_agent' WHEN club <> '' THEN 'contracted' END status
FROM player_feed
"""

FEED_AMOUNTS_SQL = f"""
SELECT player_id, snapshot_date, f.market_value AS value_text, f.salary AS salary_text,
       {parse_money_sql("f.market_value")} AS market_value, {parse_money_sql("f.salary")} AS salary
FROM player_feed f
"""

STAMPED_FEED_SQL = f"SELECT *, {SNAPSHOT_START} AS updated_at FROM player_feed"

DISTINCT_RAW_ROWS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {PLAYER_COLUMNS_SQL}) AS copies FROM player_feed
QUALIFY row_number() OVER (PARTITION BY {PLAYER_COLUMNS_SQL} ORDER BY snapshot_date DESC, received_at DESC) = 1
"""

AFFECTED_CONTINENTS_SQL = f"SELECT DISTINCT continent FROM {ENRICHED_FEED}"

UNMAPPED_ROWS_SQL = (
    f"{FEED_CONTINENTS_SQL} WHERE continent = 'Unknown' OR continent IS NULL"
)

"""DuckDB reference queries for the reports, used to verify results in tests."""

from squadledger.history.duckdb_sql import CLUB_MOVES, ROSTER

ORIGIN_SUMMARY_SQL = f"""
SELECT CASE grouping(continent, nationality) WHEN 0 THEN 'nationality' WHEN 1 THEN 'continent'
            ELSE 'total' END AS grain,
       continent, nationality, count(*) AS players, avg(age) AS avg_age, avg(score) AS avg_score,
       avg(market_value) AS avg_value, sum(market_value) AS total_value, sum(salary) AS total_salary
FROM {ROSTER} GROUP BY ROLLUP (continent, nationality)
"""

MOST_VALUABLE_SQL = f"""
SELECT continent,
       (row_number() OVER (PARTITION BY continent ORDER BY market_value DESC, player_id))::INT
       AS place, player_id, player_name, club, market_value,
       market_value / sum(market_value) OVER (PARTITION BY continent) AS value_share
FROM {ROSTER} WHERE market_value > 0 QUALIFY place <= 10
"""

PAYROLLS_SQL = f"""
SELECT club, count(*) AS players, count(DISTINCT nullif(continent, 'Unknown')) AS continents,
       sum(salary) AS total_salary, sum(market_value) AS total_value,
       median(salary) AS median_salary,
       first(player_id ORDER BY salary DESC, player_id) FILTER (salary IS NOT NULL) AS top_earner_id
FROM {ROSTER} WHERE club IS NOT NULL GROUP BY club
"""

VALUE_BY_AGE_SQL = f"""
SELECT continent, age, count(*) AS players, quantile_cont(market_value, 0.25) AS value_p25,
       quantile_cont(market_value, 0.5) AS value_p50,
       quantile_cont(market_value, 0.75) AS value_p75,
       avg(score) AS avg_score
FROM {ROSTER} WHERE age IS NOT NULL AND market_value > 0 GROUP BY continent, age
"""

TRANSFER_FLOWS_SQL = f"""
SELECT from_club, to_club, count(*) AS moves, count(DISTINCT player_id) AS players,
       sum(market_value) AS total_value, max(snapshot_date) AS last_move
FROM {CLUB_MOVES} GROUP BY from_club, to_club
"""

_PAGE_RANK_CTES = "".join(f""", pull_{step + 1} AS MATERIALIZED (
        SELECT club, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(pull), 0) FROM pull_{step} JOIN clubs USING (club)
            WHERE moves_out = 0
        ) / n) AS pull
        FROM clubs LEFT JOIN (
            SELECT to_club AS club, sum(pull * moves / moves_out) AS inflow
            FROM pull_{step} JOIN clubs USING (club) JOIN flows ON club = from_club GROUP BY to_club
        ) USING (club)
    )""" for step in range(20))

TRANSFER_PAGE_RANK_SQL = f"""
WITH flows AS MATERIALIZED ({TRANSFER_FLOWS_SQL}), clubs AS MATERIALIZED (
    SELECT club, (count(*) OVER ())::DOUBLE AS n,
           (SELECT coalesce(sum(moves), 0) FROM flows WHERE to_club = club)::BIGINT AS moves_in,
           (SELECT coalesce(sum(moves), 0) FROM flows WHERE from_club = club)::BIGINT AS moves_out
    FROM (SELECT DISTINCT club FROM player_feed WHERE club IS NOT NULL)
), pull_0 AS (SELECT club, 1 / n AS pull FROM clubs){_PAGE_RANK_CTES}
SELECT club, pull, moves_in, moves_out FROM pull_20 JOIN clubs USING (club)
"""

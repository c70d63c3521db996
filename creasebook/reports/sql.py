"""DuckDB SQL reference implementations of the exact reports, used by the tests."""

from creasebook.operators.sql import (
    IS_DISMISSAL,
    SCORING_AGGREGATES,
    BALLS_WITH_SEASON,
    BALLS_WITH_VENUE,
)

_GROUP_AND_ORDER_DESC = "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST"

HOST_CITY_COUNT_SQL = """
    SELECT count(match_city) AS city_count FROM (SELECT DISTINCT match_city FROM league_matches)"""

BOUNDARY_DOT_TOTALS_SQL = f"""
    SELECT total_boundaries, total_dot_balls FROM (SELECT {SCORING_AGGREGATES} FROM deliveries)"""

BOUNDARIES_BY_TEAM_SQL = f"""
    SELECT batting_team, count(*) FILTER (total_runs >= 4) AS total_boundaries
    FROM deliveries {_GROUP_AND_ORDER_DESC}"""

DOT_BALLS_BY_TEAM_SQL = f"""
    SELECT bowling_team, count(*) FILTER (total_runs = 0) AS total_dot_balls
    FROM deliveries {_GROUP_AND_ORDER_DESC}"""

DISMISSALS_BY_KIND_SQL = f"""
    SELECT dismissal_kind, count(*) AS total_dismissals
    FROM deliveries WHERE {IS_DISMISSAL} GROUP BY ALL"""

TOP_EXTRAS_BOWLERS_SQL = f"""
    SELECT bowler, sum(extra_runs)::BIGINT AS total_extra_runs
    FROM deliveries {_GROUP_AND_ORDER_DESC} LIMIT 5"""

RUNS_BY_VENUE_SQL = f"""
    SELECT match_venue, sum(total_runs)::BIGINT AS total_runs_scored
    FROM {BALLS_WITH_VENUE} {_GROUP_AND_ORDER_DESC}"""

VENUE_RUNS_BY_YEAR_SQL = f"""
    SELECT year(match_date)::INTEGER AS year, sum(total_runs)::BIGINT AS total_runs_scored
    FROM {BALLS_WITH_VENUE} WHERE match_venue = 'Eden Gardens' {_GROUP_AND_ORDER_DESC}"""

SCORING_CUBE_SQL = f"""
    SELECT grouping(year, match_venue, batting_team)::INTEGER AS level,
        year, match_venue, batting_team, {SCORING_AGGREGATES}
    FROM (SELECT *, year(match_date)::INTEGER AS year FROM {BALLS_WITH_VENUE})
    GROUP BY CUBE (year, match_venue, batting_team) HAVING count(*) > 0"""

TEAM_NEEDS_SQL = f"""
    WITH balls AS (
        SELECT season, batting_team, bowling_team, coalesce(total_runs, 0) AS runs,
            {IS_DISMISSAL}::INTEGER AS fell,
            nullif(avg(runs) OVER (PARTITION BY season), 0) AS usual_runs,
            nullif(avg(fell) OVER (PARTITION BY season), 0) AS usual_falls
        FROM {BALLS_WITH_SEASON}),
    batting AS (
        SELECT batting_team AS team, season, avg(runs) / min(usual_runs) AS scoring_index,
            avg(fell) / min(usual_falls) AS losing_index
        FROM balls GROUP BY ALL),
    bowling AS (
        SELECT bowling_team AS team, season, avg(runs) / min(usual_runs) AS conceding_index,
            avg(fell) / min(usual_falls) AS striking_index
        FROM balls GROUP BY ALL),
    gaps AS (
        SELECT *, [round(1 - scoring_index, 12), round(losing_index - 1, 12),
            round(conceding_index - 1, 12), round(1 - striking_index, 12)] AS shortfalls
        FROM batting JOIN bowling USING (team, season))
    SELECT * EXCLUDE (shortfalls), if(list_max(shortfalls) IS NULL, NULL,
        ['aggressive_batters', 'anchor_batters', 'economical_bowlers', 'wicket_taking_bowlers']
            [list_position(shortfalls, list_max(shortfalls))]) AS need
    FROM gaps"""

"""DuckDB SQL reference implementations of the chart queries, used by the tests."""

from creasebook.auction.sql import AUCTION_TARGETS_SQL
from creasebook.operators.sql import (
    ALL_ROUNDERS,
    BATTING_STATS,
    BOWLING,
    BALLS_WITH_SEASON,
)
from creasebook.players.sql import PLAYER_PROFILES_SQL

_RATIOS = f"""(
    SELECT player,
        unnest(['average', 'batting_strike_rate', 'economy_rate', 'bowling_strike_rate']) AS metric,
        unnest([per_out, pace, per_over, per_wicket]) AS value,
        unnest([true, true, false, false]) AS more_is_better
    FROM {ALL_ROUNDERS})"""

STRIKE_RATE_COMPARISON_SQL = f"""
    SELECT player, pace AS batting_strike_rate, per_wicket AS bowling_strike_rate
    FROM {ALL_ROUNDERS}"""

AVERAGE_VS_ECONOMY_SQL = f"""
    SELECT player, per_out AS average, per_over AS economy_rate FROM {ALL_ROUNDERS}"""

VALUE_VS_PERFORMANCE_SQL = f"""
    FROM ({STRIKE_RATE_COMPARISON_SQL}) LEFT JOIN player_values USING (player)"""

STRIKE_RATE_HEATMAP_SQL = f"""
    SELECT player, metric, value, percent_rank() OVER (
        PARTITION BY metric ORDER BY if(more_is_better, value, -value)) AS intensity
    FROM {_RATIOS} WHERE value IS NOT NULL AND metric LIKE '%strike_rate'"""

RADAR_SCORES_SQL = f"""
    SELECT player, metric, value,
        if(more_is_better, value - min(value) OVER spoke, max(value) OVER spoke - value)
            / nullif(max(value) OVER spoke - min(value) OVER spoke, 0) AS score
    FROM {_RATIOS} WINDOW spoke AS (PARTITION BY metric)"""

BOUNDARY_RUNS_VS_WICKETS_SQL = f"""
    SELECT player, runs_from_fours, runs_from_sixes, total_wickets FROM ({PLAYER_PROFILES_SQL})"""

ROLE_DISTRIBUTION_SQL = f"""
    SELECT CASE
            WHEN total_balls_faced >= 500 AND total_balls_bowled >= 300 THEN 'all-rounder'
            WHEN total_balls_faced >= 500 THEN 'batsman'
            WHEN total_balls_bowled >= 500 THEN 'bowler'
            ELSE 'unqualified' END AS role,
        count(*) AS players, count(*) / sum(count(*)) OVER () AS share
    FROM ({PLAYER_PROFILES_SQL}) GROUP BY role"""

STRIKE_RATE_HISTOGRAM_SQL = f"""
    SELECT metric, bin_start::BIGINT AS bin_start, count(*) AS players FROM (
        SELECT 'batting_strike_rate' AS metric, floor(pace / 10) * 10 AS bin_start
        FROM {BATTING_STATS} WHERE faced >= 500 AND player IS NOT NULL
        UNION ALL
        SELECT 'bowling_strike_rate', floor(per_wicket / 2) * 2
        FROM {BOWLING} WHERE bowled >= 500 AND player IS NOT NULL)
    WHERE bin_start IS NOT NULL GROUP BY ALL"""

SEASON_TREND_SQL = f"""
    FROM (
        SELECT batsman AS player, season,
            sum(batsman_runs) / nullif(count(dismissal_kind), 0) AS average,
            100 * sum(batsman_runs) / count(*) AS batting_strike_rate
        FROM {BALLS_WITH_SEASON} GROUP BY ALL
    ) FULL JOIN (
        SELECT bowler AS player, season, 6 * sum(total_runs) / count(*) AS economy_rate,
            count(*) / nullif(count(dismissal_kind), 0) AS bowling_strike_rate
        FROM {BALLS_WITH_SEASON} GROUP BY ALL
    ) USING (player, season)
    WHERE player IS NOT NULL AND season IS NOT NULL"""

CHART_DATA_EXPORT_SQL = f"""
    SELECT player, shortlists, total_runs, total_boundary_runs, total_wickets, average,
        batting_strike_rate, economy_rate, bowling_strike_rate
    FROM (SELECT player, count(*) AS shortlists FROM ({AUCTION_TARGETS_SQL}) GROUP BY ALL)
    JOIN ({PLAYER_PROFILES_SQL}) USING (player)"""

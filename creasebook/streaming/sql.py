"""DuckDB reference queries giving each streaming job's expected result over its full input."""

from creasebook.auction.sql import RANKINGS
from creasebook.operators.sql import IS_DISMISSAL, SCORING_AGGREGATES, BALLS_WITH_VENUE
from creasebook.plans.sql import build_current_balls_sql
from creasebook.sources.sql import PARSED_DELIVERIES

_RUNS = "coalesce(sum(total_runs), 0)::BIGINT"
_WICKETS = f"count(*) FILTER ({IS_DISMISSAL}) AS wickets"
_BOUNDARIES = "count(*) FILTER (total_runs >= 4) AS boundaries"

STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, if(count(reason) = 0, 'loaded', 'rejected') AS status,
        count(record_no) AS records, if(status = 'loaded', records, 0) AS loaded_rows,
        if(status = 'loaded', {_RUNS}, 0) AS loaded_runs
    FROM (SELECT DISTINCT file_name FROM delivery_csv)
    LEFT JOIN {PARSED_DELIVERIES} USING (file_name) GROUP BY file_name"""

STREAM_VENUE_RUNS_SQL = f"""
    SELECT match_venue, year(match_date)::INTEGER AS year, {SCORING_AGGREGATES}
    FROM {BALLS_WITH_VENUE} GROUP BY ALL"""

STREAM_SHORTLISTS_SQL = f"""
    SELECT category, rank, player, metric_value FROM {RANKINGS}
    WHERE rank <= 10 AND category NOT IN ('anchor_batters', 'hard_hitters')"""

STREAM_LIVE_SCOREBOARD_SQL = f"""
    SELECT match_id, inning, count(*) AS balls, {_RUNS} AS runs, {_WICKETS}, {_BOUNDARIES},
        count(*) FILTER (total_runs = 0) AS dot_balls
    FROM {build_current_balls_sql()} GROUP BY ALL"""

STREAM_SCORING_WINDOWS_SQL = f"""
    SELECT match_id, to_timestamp(floor(epoch(bowled_at) / 900) * 900) AS window_start,
        count(*) AS balls, {_RUNS} AS runs, {_BOUNDARIES}, {_WICKETS}
    FROM {build_current_balls_sql("sent_at <= bowled_at + INTERVAL 10 MINUTES")} GROUP BY ALL"""

STREAM_BOWLING_SPELLS_SQL = f"""
    WITH pauses AS (
        SELECT *, bowled_at - lag(bowled_at) OVER (PARTITION BY match_id, bowler ORDER BY bowled_at)
            > INTERVAL 15 MINUTES AS resumes
        FROM {build_current_balls_sql()} WHERE bowler IS NOT NULL AND bowled_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER (
            PARTITION BY match_id, bowler ORDER BY bowled_at) AS spell
        FROM pauses)
    SELECT match_id, bowler, min(bowled_at) AS spell_start, max(bowled_at) AS spell_end,
        count(*) AS balls, {_RUNS} AS runs_conceded, {_WICKETS}
    FROM numbered GROUP BY match_id, bowler, spell"""

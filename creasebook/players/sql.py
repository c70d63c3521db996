"""DuckDB SQL equivalents of the player queries, used by the tests as reference results."""

from creasebook.operators.sql import (
    BATTING_INNINGS,
    IS_DISMISSAL,
    PHASE,
    BALLS_WITH_SEASON,
    batting_stats_sql,
    bowling_stats_sql,
)

_MATCH_DATES = """(
    SELECT match_id, min(match_date) AS match_date FROM league_matches
    WHERE match_date IS NOT NULL GROUP BY ALL)"""


def _build_profiles_sql(balls_sql: str) -> str:
    return f"""
    SELECT player, coalesce(seasons, 0) AS seasons_played, coalesce(runs, 0) AS total_runs,
        coalesce(faced, 0) AS total_balls_faced, coalesce(outs, 0) AS outs,
        pace AS batting_strike_rate, per_out AS average,
        coalesce(in_fours, 0) AS runs_from_fours, coalesce(in_sixes, 0) AS runs_from_sixes,
        coalesce(in_fours + in_sixes, 0) AS total_boundary_runs,
        coalesce(bowled, 0) AS total_balls_bowled, coalesce(conceded, 0) AS total_runs_conceded,
        coalesce(wickets, 0) AS total_wickets, per_over AS economy_rate,
        per_wicket AS bowling_strike_rate
    FROM {batting_stats_sql(balls_sql)} FULL JOIN {bowling_stats_sql(balls_sql)} USING (player)
    WHERE player IS NOT NULL"""


PLAYER_PROFILES_SQL = _build_profiles_sql(BALLS_WITH_SEASON)

RECENT_BALLS = f"""(
    FROM {BALLS_WITH_SEASON} WHERE season IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY season DESC) <= 2)"""

RECENT_FORM_SQL = _build_profiles_sql(RECENT_BALLS)

AVAILABLE_PLAYERS_SQL = (
    f"FROM ({PLAYER_PROFILES_SQL}) ANTI JOIN unavailable_players USING (player)"
)

ROLLING_BATTING_FORM_SQL = f"""
    SELECT batsman, match_id, inning, match_date, row_number() OVER career AS innings_no, runs,
        (sum(runs) OVER career)::BIGINT AS career_runs,
        (sum(runs) OVER (career ROWS 9 PRECEDING))::BIGINT AS form_runs,
        100 * form_runs / sum(balls) OVER (career ROWS 9 PRECEDING) AS form_strike_rate
    FROM {BATTING_INNINGS} JOIN {_MATCH_DATES} USING (match_id)
    WINDOW career AS (PARTITION BY batsman ORDER BY match_date, match_id, inning)"""

BATTING_CONSISTENCY_SQL = f"""
    SELECT batsman, count(*) AS innings, avg(runs) AS mean_runs, median(runs) AS median_runs,
        stddev_samp(runs) AS stddev_runs, max(runs) AS highest_runs,
        count(*) FILTER (runs >= 50) AS fifties
    FROM {BATTING_INNINGS} GROUP BY batsman HAVING sum(balls) >= 500"""


def build_partnerships_sql(credit_condition: str) -> str:
    """Build the partnerships SQL; ``broken_by`` considers balls matching ``credit_condition``."""
    return f"""
    WITH positions AS (
        SELECT match_id, inning, "over", ball, bool_or({IS_DISMISSAL}) AS fell FROM deliveries
        WHERE "over" IS NOT NULL AND ball IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (fell) OVER (
            PARTITION BY match_id, inning ORDER BY "over", ball
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS partnership_no
        FROM positions)
    SELECT match_id, inning, partnership_no, least(min(batsman), min(non_striker)) AS batter_a,
        greatest(max(batsman), max(non_striker)) AS batter_b, count(*) AS balls,
        coalesce(sum(total_runs), 0)::BIGINT AS runs,
        min(bowler) FILTER ({credit_condition}) AS broken_by
    FROM deliveries JOIN numbered USING (match_id, inning, "over", ball) GROUP BY ALL"""


PARTNERSHIPS_SQL = build_partnerships_sql(IS_DISMISSAL)

VENUE_ADJUSTED_BATTING_SQL = """
    WITH grounds AS (
        FROM league_matches WHERE match_date IS NOT NULL AND match_venue IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_date, match_venue) = 1),
    judged AS (
        SELECT *, avg(batsman_runs) OVER (PARTITION BY match_venue, year(match_date)) AS par
        FROM deliveries JOIN grounds USING (match_id) WHERE batsman_runs IS NOT NULL)
    SELECT batsman, count(*) AS balls, sum(batsman_runs)::BIGINT AS runs, sum(par) AS par_runs,
        runs / nullif(par_runs, 0) AS run_index
    FROM judged WHERE batsman IS NOT NULL GROUP BY batsman HAVING balls >= 500"""

PHASE_SPLITS_SQL = f"""
    WITH regular AS (
        SELECT *, {PHASE} AS phase FROM deliveries
        WHERE inning IN (1, 2) AND "over" BETWEEN 0 AND 19),
    roles AS (
        SELECT *, avg(scored) OVER (PARTITION BY discipline, phase) AS usual FROM (
            SELECT batsman AS player, 'batting' AS discipline, phase, dismissal_kind,
                coalesce(batsman_runs, 0) AS scored
            FROM regular
            UNION ALL
            SELECT bowler, 'bowling', phase, dismissal_kind, coalesce(total_runs, 0) FROM regular))
    SELECT player, discipline, phase, count(*) AS balls, sum(scored)::BIGINT AS runs,
        count(*) FILTER ({IS_DISMISSAL}) AS dismissals,
        avg(scored) / nullif(min(usual), 0) AS rate_index
    FROM roles WHERE player IS NOT NULL GROUP BY ALL"""

BATTER_BOWLER_MATCHUPS_SQL = f"""
    SELECT *, 100 * runs / balls AS strike_rate,
        100 * (sum(runs) OVER career - runs) / nullif(sum(balls) OVER career - balls, 0)
            AS other_strike_rate
    FROM (
        SELECT batsman, bowler, count(*) AS balls, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
            count(*) FILTER ({IS_DISMISSAL}) AS dismissals
        FROM deliveries WHERE batsman IS NOT NULL GROUP BY ALL)
    WINDOW career AS (PARTITION BY batsman) QUALIFY bowler IS NOT NULL"""

OFFICIAL_PLAYER_FIGURES_SQL = """
    WITH roles AS (
        SELECT unnest([batsman, bowler, player_dismissed]) AS player,
            unnest(['bats', 'bowls', 'out']) AS role, dismissal_kind AS kind,
            coalesce(batsman_runs, 0) AS hit, coalesce(extras, '') AS extra,
            if(extra IN ('wides', 'noballs'), coalesce(extra_runs, 0), 0) AS penalty
        FROM deliveries)
    SELECT player, sum(if(role = 'bats', hit, 0))::BIGINT AS runs,
        count(*) FILTER (role = 'bats' AND extra <> 'wides') AS balls_faced,
        count(*) FILTER (role = 'out' AND kind NOT IN ('NA', 'retired hurt')) AS outs,
        count(*) FILTER (role = 'bowls' AND extra NOT IN ('wides', 'noballs')) AS balls_bowled,
        sum(if(role = 'bowls', hit::BIGINT + penalty, 0))::BIGINT AS runs_conceded,
        count(*) FILTER (role = 'bowls' AND kind IN (
            'caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')) AS wickets,
        100 * runs / nullif(balls_faced, 0) AS batting_strike_rate,
        runs / nullif(outs, 0) AS average,
        6 * runs_conceded / nullif(balls_bowled, 0) AS economy_rate
    FROM roles WHERE player <> 'NA' GROUP BY player"""

FIELDING_RECORDS_SQL = """
    SELECT fielder, count(*) FILTER (dismissal_kind = 'caught') AS catches,
        count(*) FILTER (dismissal_kind = 'stumped') AS stumpings,
        count(*) FILTER (dismissal_kind = 'run out') AS run_outs,
        count(DISTINCT match_id) AS match_count, stumpings > 0 AS is_keeper
    FROM deliveries
    WHERE dismissal_kind IN ('caught', 'stumped', 'run out') AND fielder NOT IN ('', 'NA')
    GROUP BY fielder"""

SEASON_LEADERS_SQL = f"""
    WITH credits AS (
        SELECT season, unnest(['runs', 'boundary_runs', 'wickets']) AS category,
            unnest([batsman, batsman, bowler]) AS player,
            unnest([batsman_runs, if(batsman_runs IN (4, 6), batsman_runs, 0),
                {IS_DISMISSAL}::INTEGER]) AS credit
        FROM {BALLS_WITH_SEASON} WHERE season IS NOT NULL)
    SELECT season, category, row_number() OVER (
            PARTITION BY season, category ORDER BY sum(credit) DESC, player)::INTEGER AS rank,
        player, sum(credit)::BIGINT AS total
    FROM credits WHERE player IS NOT NULL GROUP BY season, category, player HAVING sum(credit) > 0
    QUALIFY rank <= 10"""

PLAYER_TEAM_HISTORY_SQL = f"""
    SELECT player, team, count(DISTINCT match_id) AS match_count, min(match_date) AS first_date,
        max(match_date) AS last_date,
        row_number() OVER (PARTITION BY player ORDER BY max(match_date) DESC, team) = 1 AS is_latest
    FROM (
        SELECT unnest([batsman, bowler]) AS player, unnest([batting_team, bowling_team]) AS team,
            match_id, match_date
        FROM deliveries JOIN {_MATCH_DATES} USING (match_id))
    WHERE player IS NOT NULL AND team IS NOT NULL GROUP BY player, team"""

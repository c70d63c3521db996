"""DuckDB subqueries shared by the ``sql`` modules, which hold the reference queries for the tests.

They compute directly from ball-level rows and share no code with the Spark jobs.
"""

IS_DISMISSAL = "coalesce(dismissal_kind <> 'NA', false)"

PHASE = """
    CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle' ELSE 'death' END"""

BALLS_WITH_SEASON = """(
    SELECT d.*, year(first_date)::INTEGER AS season
    FROM deliveries d
    LEFT JOIN (SELECT match_id, min(match_date) AS first_date FROM league_matches GROUP BY ALL)
        USING (match_id))"""

LABELLED_BALLS = f"""(
    SELECT *, if(total_runs >= 4, 'boundary', if(total_runs = 0, 'dot', 'other')) AS ball_result
    FROM {BALLS_WITH_SEASON})"""

BALLS_WITH_VENUE = f"""(
    SELECT b.*, match_venue, match_date
    FROM {LABELLED_BALLS} b JOIN league_matches USING (match_id))"""

BATTING_INNINGS = """(
    SELECT batsman, match_id, inning,
        coalesce(sum(batsman_runs), 0)::BIGINT AS runs, count(*) AS balls
    FROM deliveries
    WHERE batsman IS NOT NULL AND match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY ALL)"""

SCORING_AGGREGATES = """
    count(*) AS balls, sum(total_runs)::BIGINT AS total_runs_scored,
    count(*) FILTER (total_runs >= 4) AS total_boundaries,
    count(*) FILTER (total_runs = 0) AS total_dot_balls"""


def batting_stats_sql(source: str, dismissal_expr: str = "dismissal_kind") -> str:
    """Return a subquery of batting stats per player; non-null ``dismissal_expr`` is a dismissal."""
    return f"""(
    SELECT batsman AS player, count(DISTINCT season) AS seasons, count(*) AS faced,
        sum(batsman_runs)::BIGINT AS runs, count({dismissal_expr}) AS outs,
        4 * count(*) FILTER (batsman_runs = 4) AS in_fours,
        6 * count(*) FILTER (batsman_runs = 6) AS in_sixes,
        100 * runs / faced AS pace, runs / nullif(outs, 0) AS per_out
    FROM {source} GROUP BY batsman)"""


def bowling_stats_sql(source: str, dismissal_expr: str = "dismissal_kind") -> str:
    """Return a subquery of bowling stats per player; non-null ``dismissal_expr`` is a wicket."""
    return f"""(
    SELECT bowler AS player, count(*) AS bowled, sum(total_runs)::BIGINT AS conceded,
        count({dismissal_expr}) AS wickets,
        6 * conceded / bowled AS per_over, bowled / nullif(wickets, 0) AS per_wicket
    FROM {source} GROUP BY bowler)"""


BATTING_STATS = batting_stats_sql(BALLS_WITH_SEASON)
BOWLING = bowling_stats_sql("deliveries")

ALL_ROUNDERS = f"""(
    FROM {BATTING_STATS} JOIN {BOWLING} USING (player) WHERE faced >= 500 AND bowled >= 300)"""

BATTING_STYLES = f"""(
    SELECT batsman,
        count(*) FILTER (batsman_runs = 0) / count(*) AS dot_share,
        count(*) FILTER (batsman_runs = 4) / count(*) AS four_share,
        count(*) FILTER (batsman_runs = 6) / count(*) AS six_share,
        count(*) FILTER ({IS_DISMISSAL}) / count(*) AS out_share
    FROM deliveries WHERE batsman IS NOT NULL GROUP BY batsman HAVING count(*) >= 500)"""

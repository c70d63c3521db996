"""Entry points for the league, team and venue reports on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from creasebook.operators.enrich import with_ball_result
from creasebook.reports import estimates, league, teams, venues
from creasebook.sources.league import LeagueReader


def host_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities that have hosted a match."""
    return league.host_city_count(LeagueReader(spark, data_dir).matches)


def boundary_dot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all boundaries and dot balls."""
    return league.boundary_dot_totals(
        with_ball_result(LeagueReader(spark, data_dir).deliveries)
    )


def boundaries_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank batting teams by boundaries scored."""
    return league.boundaries_by_team(
        with_ball_result(LeagueReader(spark, data_dir).deliveries)
    )


def dot_balls_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bowling teams by dot balls bowled."""
    return league.dot_balls_by_team(
        with_ball_result(LeagueReader(spark, data_dir).deliveries)
    )


def dismissals_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissals by kind."""
    return league.dismissals_by_kind(LeagueReader(spark, data_dir).deliveries)


def top_extras_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five bowlers who conceded the most extras."""
    return league.top_extras_bowlers(LeagueReader(spark, data_dir).deliveries)


def runs_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank venues by total runs scored."""
    reader = LeagueReader(spark, data_dir)
    return venues.runs_by_venue(
        venues.aggregate_scoring_by_match(reader.deliveries, reader.matches)
    )


def venue_runs_by_year(
    spark: SparkSession, data_dir: str, venue: str = venues.DEFAULT_VENUE
) -> DataFrame:
    """Return total runs per year at ``venue``, highest first."""
    reader = LeagueReader(spark, data_dir)
    scoring = venues.aggregate_scoring_by_match(reader.deliveries, reader.matches)
    return venues.venue_runs_by_year(scoring, venue)


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of runs, boundaries and dot balls by year, venue and batting team."""
    reader = LeagueReader(spark, data_dir)
    scoring = venues.aggregate_scoring_by_match(
        reader.deliveries, reader.matches, ["batting_team"]
    )
    return venues.build_scoring_cube(scoring)


def team_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team with the season average and recommend an auction shortlist."""
    reader = LeagueReader(spark, data_dir)
    return teams.compute_team_needs(reader.deliveries, reader.matches)


def approx_player_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts by venue and year, by venue, by year and overall."""
    reader = LeagueReader(spark, data_dir)
    return estimates.estimate_distinct_players(reader.deliveries, reader.matches)


def approx_strike_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate innings strike rate percentiles per season, to benchmark qualifying thresholds."""
    reader = LeagueReader(spark, data_dir)
    return estimates.estimate_strike_rate_quantiles(reader.deliveries, reader.matches)

"""Entry points that run the player queries against the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from creasebook.players import batting, profiles, records, splits
from creasebook.sources.league import LeagueReader


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting and bowling statistics for every player."""
    reader = LeagueReader(spark, data_dir)
    return profiles.player_profiles(reader.deliveries, reader.matches)


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's profile over the two latest seasons."""
    reader = LeagueReader(spark, data_dir)
    return profiles.compute_recent_form(reader.deliveries, reader.matches)


def available_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of all players who are not listed as unavailable."""
    unavailable = LeagueReader(spark, data_dir).unavailable_players
    return profiles.filter_available_players(
        player_profiles(spark, data_dir), unavailable
    )


def rolling_batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's cumulative runs and ten-innings rolling form after every innings."""
    reader = LeagueReader(spark, data_dir)
    return batting.compute_rolling_form(reader.deliveries, reader.matches)


def batting_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of each qualifying batter's innings scores."""
    return batting.compute_consistency(LeagueReader(spark, data_dir).deliveries)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partnerships of every innings, with the bowler who broke each."""
    return batting.compute_partnerships(LeagueReader(spark, data_dir).deliveries)


def venue_adjusted_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying batter's runs relative to par for the same venues and years."""
    reader = LeagueReader(spark, data_dir)
    return batting.compute_venue_adjusted_runs(reader.deliveries, reader.matches)


def phase_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting and bowling statistics by innings phase, relative to the overall rate."""
    return splits.phase_splits(LeagueReader(spark, data_dir).deliveries)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every batter against each bowler faced."""
    return splits.compute_matchups(LeagueReader(spark, data_dir).deliveries)


def official_player_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's figures under standard cricket scoring conventions."""
    return records.compute_official_figures(LeagueReader(spark, data_dir).deliveries)


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fielder's catches, stumpings and run outs, flagging likely wicketkeepers."""
    return records.compute_fielding_records(LeagueReader(spark, data_dir).deliveries)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten run scorers, boundary hitters and wicket takers of every season."""
    reader = LeagueReader(spark, data_dir)
    return records.rank_season_leaders(reader.deliveries, reader.matches)


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that each player has played for, flagging the latest one."""
    reader = LeagueReader(spark, data_dir)
    return records.build_team_history(reader.deliveries, reader.matches)

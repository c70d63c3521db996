"""Auction queries over the tables in ``data_dir``.

The numbers quoted in the docstrings assume the default thresholds (``marks``).
"""

from pyspark.sql import DataFrame, SparkSession

from creasebook.auction import (
    backtest,
    bargains,
    bid_lists,
    replacements,
    retention,
    shortlists,
    specialists,
    spending,
)
from creasebook.auction.categories import standard_categories
from creasebook.operators.totals import compute_career_stats
from creasebook.sources.league import LeagueReader
from creasebook.thresholds import ShortlistThresholds


def aggressive_batters(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 batters by strike rate (minimum 500 balls faced)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return shortlists.aggressive_batters(deliveries, marks.min_balls, marks.list_length)


def anchor_batters(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 batters by average (minimum 3 seasons, 500 balls and 130 strike rate)."""
    reader = LeagueReader(spark, data_dir)
    minimums = marks.min_seasons, marks.min_balls, marks.anchor_strike_rate
    return shortlists.anchor_batters(
        reader.deliveries,
        reader.matches,
        *minimums,
        marks.exclude_na,
        marks.list_length
    )


def hard_hitters(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 batters by runs from fours and sixes (minimum 3 seasons)."""
    reader = LeagueReader(spark, data_dir)
    return shortlists.hard_hitters(
        reader.deliveries, reader.matches, marks.min_seasons, marks.list_length
    )


def boundary_share_hitters(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 batters by share of runs from boundaries (minimum 3 seasons, 500 balls)."""
    reader = LeagueReader(spark, data_dir)
    return shortlists.boundary_share_hitters(
        reader.deliveries,
        reader.matches,
        marks.min_seasons,
        marks.min_balls,
        marks.list_length,
    )


def economical_bowlers(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the 10 bowlers with the lowest economy rate (minimum 500 balls bowled)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return shortlists.economical_bowlers(deliveries, marks.min_balls, marks.list_length)


def wicket_taking_bowlers(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the 10 bowlers with the fewest balls per wicket (minimum 500 balls bowled)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return shortlists.wicket_taking_bowlers(
        deliveries, marks.min_balls, marks.exclude_na, marks.list_length
    )


def all_rounders(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 all-rounders by batting strike rate (minimum 500 balls faced, 300 bowled)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return shortlists.all_rounders(
        deliveries,
        marks.min_balls,
        marks.all_rounder_balls_bowled,
        marks.exclude_na,
        marks.list_length,
    )


def all_rounders_combined_rank(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 all-rounders, weighting batting and bowling strike rate ranks equally."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return shortlists.all_rounders_combined_rank(
        deliveries,
        marks.min_balls,
        marks.all_rounder_balls_bowled,
        marks.exclude_na,
        marks.list_length,
    )


def wicketkeepers(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 wicketkeepers by batting strike rate (minimum 500 balls faced)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return specialists.get_top_wicketkeepers(
        deliveries, marks.min_balls, marks.list_length
    )


def partnership_breakers(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the 10 bowlers who most often break a partnership of 50+ runs (minimum 500 balls)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return specialists.partnership_breakers(
        deliveries, min_balls=marks.min_balls, n=marks.list_length
    )


def pressure_bowlers(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Return the top 10 bowlers by dot-ball share, with their maiden counts (minimum 500 balls)."""
    deliveries = LeagueReader(spark, data_dir).deliveries
    return specialists.pressure_bowlers(deliveries, marks.min_balls, marks.list_length)


def chase_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 batters by strike rate when the required run rate is between 9 and 18."""
    return specialists.chase_finishers(LeagueReader(spark, data_dir).deliveries)


def auction_targets(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Combine all six shortlists into one bid list, flagging the top 3 of each as priorities."""
    reader = LeagueReader(spark, data_dir)
    stats = compute_career_stats(reader.deliveries, reader.matches, marks.exclude_na)
    return bid_lists.auction_targets(
        stats, standard_categories(marks), marks.list_length
    )


def available_auction_targets(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Build the bid list from available players only, with each player's auction value."""
    reader = LeagueReader(spark, data_dir)
    stats = compute_career_stats(reader.deliveries, reader.matches, marks.exclude_na)
    categories = standard_categories(marks)
    return bid_lists.build_available_auction_targets(
        stats,
        reader.unavailable_players,
        reader.player_values,
        categories,
        marks.list_length,
    )


def cleaned_auction_targets(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Build the bid list after dropping invalid and duplicate deliveries and resolving names."""
    reader = LeagueReader(spark, data_dir)
    return bid_lists.build_cleaned_auction_targets(
        reader.deliveries, reader.matches, marks
    )


def player_rankings(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Rank all qualifying players in each category, to provide fallbacks beyond the top 10."""
    reader = LeagueReader(spark, data_dir)
    stats = compute_career_stats(reader.deliveries, reader.matches, marks.exclude_na)
    return bid_lists.rank_players(stats, standard_categories(marks))


def shortlists_without_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three dismissal-based shortlists without counting the string 'NA' as a dismissal."""
    reader = LeagueReader(spark, data_dir)
    stats = compute_career_stats(reader.deliveries, reader.matches, exclude_na=True)
    return bid_lists.build_dismissal_shortlists(stats)


def value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available batters and bowlers who are Pareto-optimal on price and performance."""
    reader = LeagueReader(spark, data_dir)
    return bargains.find_value_picks(
        reader.deliveries, reader.player_values, reader.unavailable_players
    )


def replacement_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3 available batters most similar in style to each unavailable batter."""
    reader = LeagueReader(spark, data_dir)
    return replacements.find_replacement_batters(
        reader.deliveries, reader.unavailable_players
    )


def retention_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4 players that each existing team is most likely to retain."""
    reader = LeagueReader(spark, data_dir)
    return retention.find_retention_candidates(
        reader.deliveries, reader.matches, reader.player_values
    )


def player_spending_limits(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
    purse: float = spending.DEFAULT_PURSE,
    team: str | None = None,
) -> DataFrame:
    """Allocate a franchise's purse into a spending limit for each auction target."""
    reader = LeagueReader(spark, data_dir)
    tables = (
        reader.deliveries,
        reader.matches,
        reader.player_values,
        reader.unavailable_players,
    )
    return spending.player_spending_limits(*tables, purse, team=team, marks=marks)


def shortlist_backtest(
    spark: SparkSession,
    data_dir: str,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Backtest each pre-season bid list, comparing its targets' results with other qualifiers'."""
    reader = LeagueReader(spark, data_dir)
    return backtest.backtest_shortlists(reader.deliveries, reader.matches, marks)

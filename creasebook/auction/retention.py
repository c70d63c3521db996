"""Players that existing teams are likely to retain, and who therefore may not enter the auction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.metrics import sum_or_zero
from creasebook.functions.scoring import all_not_null
from creasebook.operators.enrich import filter_to_dated_matches, filter_to_seasons
from creasebook.operators.ranking import top_n_per_group
from creasebook.operators.totals import (
    aggregate_batting_totals,
    aggregate_bowling_totals,
)
from creasebook.players.profiles import get_latest_seasons, with_auction_value
from creasebook.quality.cleaning import People
from creasebook.thresholds import RUNS_PER_WICKET


def find_retention_candidates(
    deliveries: DataFrame,
    matches: DataFrame,
    player_values: DataFrame,
    players_per_team: int = 4,
    num_seasons: int = 2,
) -> DataFrame:
    """Return each team's top ``players_per_team`` players by ``impact`` in the latest seasons.

    Player and team names are resolved first. Each player is assigned to the team they last played
    for, and ``impact`` is their recent runs for that team plus ``RUNS_PER_WICKET`` per wicket.
    """
    name_resolver = People.of(deliveries, matches)
    seasons = get_latest_seasons(deliveries, matches, num_seasons)
    recent_deliveries = name_resolver.rename(
        filter_to_seasons(deliveries, matches, seasons)
    )
    group_cols = ["team", "match_id"]
    batting = aggregate_batting_totals(
        recent_deliveries.withColumnRenamed("batting_team", "team"), group_cols
    )
    bowling = aggregate_bowling_totals(
        recent_deliveries.withColumnRenamed("bowling_team", "team"), group_cols
    )
    scorecards = batting.unionByName(bowling, allowMissingColumns=True)

    metric_cols = ("total_runs", "total_wickets")
    latest_first = F.struct(-F.unix_date("last_date"), "team")
    squads = (
        filter_to_dated_matches(
            scorecards.filter(all_not_null(["player", "team"])), matches
        )
        .groupBy("player", "team")
        .agg(
            F.max("match_date").alias("last_date"),
            *(sum_or_zero(c).alias(c) for c in metric_cols)
        )
        .groupBy("player")
        .agg(F.min_by(F.struct("team", *metric_cols), latest_first).alias("stint"))
        .select("player", "stint.*")
        .withColumn(
            "impact", F.col("total_runs") + RUNS_PER_WICKET * F.col("total_wickets")
        )
    )
    top_players = top_n_per_group(
        squads, ["team"], [F.desc("impact"), "player"], players_per_team
    )
    candidates = top_players.select("team", "rank", "player", *metric_cols, "impact")
    return with_auction_value(candidates, name_resolver.values(player_values))

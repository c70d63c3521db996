"""Per-player batting and bowling aggregates used by every shortlist, profile and chart.

All totals are additive, so Spark partially aggregates them before the shuffle, and a player with a
third of all deliveries causes no skew. Anything that needs the match table is pre-aggregated by
player and match, so the join shuffles scorecards instead of deliveries. Likewise, a ``rename``
such as ``People.rename`` is applied after pre-aggregating by raw name and team.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null
from creasebook.operators.enrich import filter_to_dated_matches, with_match_columns
from creasebook.schemas import INNINGS_KEY

NameMapper = Callable[[DataFrame], DataFrame]

BATTING_TOTALS = (
    "total_balls_faced",
    "total_runs",
    "outs",
    "runs_from_fours",
    "runs_from_sixes",
    "total_boundary_runs",
)
BOWLING_TOTALS = ("total_balls_bowled", "total_runs_conceded", "total_wickets")
# Batting totals weighted by the match's row count in the match table, mapped to source columns.
LISTED_TOTALS = {
    "listed_balls": "total_balls_faced",
    "listed_runs": "total_runs",
    "listed_outs": "outs",
}


def aggregate_batting_totals(
    deliveries: DataFrame,
    group_cols: Sequence[str] = (),
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Aggregate ``BATTING_TOTALS`` by ``player`` and ``group_cols``; null names form one group."""
    aggregations = {
        "total_balls_faced": metrics.balls(),
        "total_runs": metrics.runs_scored(),
        "outs": metrics.dismissals(exclude_na),
        "runs_from_fours": metrics.boundary_runs([4]),
        "runs_from_sixes": metrics.boundary_runs([6]),
        "total_boundary_runs": metrics.boundary_runs(),
    }
    return _aggregate_by_player(
        deliveries, "batsman", "batting_team", group_cols, aggregations, rename
    )


def aggregate_bowling_totals(
    deliveries: DataFrame,
    group_cols: Sequence[str] = (),
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Aggregate ``BOWLING_TOTALS`` by ``player`` and ``group_cols``; null names form one group."""
    aggregations = {
        "total_balls_bowled": metrics.balls(),
        "total_runs_conceded": metrics.runs_conceded(),
        "total_wickets": metrics.dismissals(exclude_na),
    }
    return _aggregate_by_player(
        deliveries, "bowler", "bowling_team", group_cols, aggregations, rename
    )


def _aggregate_by_player(
    df: DataFrame,
    player_col: str,
    team_col: str,
    group_cols: Sequence[str],
    aggregations: dict[str, Column],
    rename: NameMapper | None,
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if rename:
        df = rename(
            df.groupBy(*dict.fromkeys([player_col, team_col, *group_cols])).agg(
                *agg_exprs
            )
        )
        agg_exprs = [F.sum(name).alias(name) for name in aggregations]
    return df.groupBy(F.col(player_col).alias("player"), *group_cols).agg(*agg_exprs)


def with_batting_ratios(totals: DataFrame) -> DataFrame:
    """Add ``batting_strike_rate`` and ``average``."""
    return totals.withColumns(
        {
            "batting_strike_rate": metrics.batting_strike_rate(
                "total_runs", "total_balls_faced"
            ),
            "average": metrics.batting_average("total_runs", "outs"),
        }
    )


def with_bowling_ratios(totals: DataFrame) -> DataFrame:
    """Add ``economy_rate`` and ``bowling_strike_rate``."""
    balls_bowled = F.col("total_balls_bowled")
    return totals.withColumns(
        {
            "economy_rate": metrics.economy_rate("total_runs_conceded", balls_bowled),
            "bowling_strike_rate": metrics.bowling_strike_rate(
                balls_bowled, "total_wickets"
            ),
        }
    )


def compute_batting_stats(deliveries: DataFrame, exclude_na: bool = False) -> DataFrame:
    """Compute batting totals and ratios per player."""
    return with_batting_ratios(
        aggregate_batting_totals(deliveries, exclude_na=exclude_na)
    )


def compute_bowling_stats(
    deliveries: DataFrame, exclude_na: bool = False, rename: NameMapper | None = None
) -> DataFrame:
    """Compute bowling totals and ratios per player."""
    return with_bowling_ratios(
        aggregate_bowling_totals(deliveries, exclude_na=exclude_na, rename=rename)
    )


def build_listed_scorecards(
    deliveries: DataFrame,
    matches: DataFrame,
    exclude_na: bool = False,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return batting totals, listed totals and ``season`` per player, match and ``group_cols``."""
    scorecards = aggregate_batting_totals(
        deliveries, ["match_id", *group_cols], exclude_na
    )
    listed_exprs = {
        name: F.col("listings") * F.col(source_col)
        for name, source_col in LISTED_TOTALS.items()
    }
    return with_match_columns(scorecards, matches, "season", "listings").withColumns(
        listed_exprs
    )


def with_listed_ratios(totals: DataFrame) -> DataFrame:
    """Add ``listed_strike_rate`` and ``listed_average``."""
    return totals.withColumns(
        {
            "listed_strike_rate": metrics.batting_strike_rate(
                "listed_runs", "listed_balls"
            ),
            "listed_average": metrics.batting_average("listed_runs", "listed_outs"),
        }
    )


def compute_batting_career_stats(
    deliveries: DataFrame,
    matches: DataFrame,
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Return the ``compute_batting_stats`` columns plus those that need the match table.

    These are ``seasons_played`` and the ``listed_`` metrics used to evaluate anchor batters. The
    latter count a delivery once per matching row in the match table, so unmatched ones are excluded.
    """
    agg_exprs = [F.sum(name).alias(name) for name in (*BATTING_TOTALS, *LISTED_TOTALS)]
    partial_totals = build_listed_scorecards(
        deliveries, matches, exclude_na, ["batting_team"] if rename else []
    )
    if rename:
        by_raw_name = partial_totals.groupBy(
            F.col("player").alias("batsman"), "batting_team", "season"
        )
        partial_totals = rename(by_raw_name.agg(*agg_exprs)).withColumnRenamed(
            "batsman", "player"
        )
    career_totals = partial_totals.groupBy("player").agg(
        metrics.seasons_played().alias("seasons_played"), *agg_exprs
    )
    return with_listed_ratios(with_batting_ratios(career_totals))


def join_batting_and_bowling(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Full outer join batting and bowling stats on ``player``, with nulls for a missing side.

    The null batter and null bowler remain separate rows, as they may not be the same person.
    Both inputs are already partitioned by player after aggregation, so the join needs no shuffle.
    """
    return batting.join(bowling, "player", "full_outer")


def compute_player_stats(deliveries: DataFrame, exclude_na: bool = False) -> DataFrame:
    """Compute batting and bowling totals and ratios for every non-null player."""
    has_player_name = F.col("player").isNotNull()
    return join_batting_and_bowling(
        compute_batting_stats(deliveries, exclude_na).filter(has_player_name),
        compute_bowling_stats(deliveries, exclude_na).filter(has_player_name),
    )


def compute_career_stats(
    deliveries: DataFrame,
    matches: DataFrame,
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Compute all per-player metrics needed by shortlists and profiles, including null names."""
    return join_batting_and_bowling(
        compute_batting_career_stats(deliveries, matches, exclude_na, rename),
        compute_bowling_stats(deliveries, exclude_na, rename),
    )


def aggregate_season_totals(
    deliveries: DataFrame,
    matches: DataFrame,
    exclude_na: bool = False,
    rename: NameMapper | None = None,
) -> DataFrame:
    """Aggregate totals by non-null player and season; null where the player did not bat or bowl."""
    scorecards = aggregate_batting_totals(
        deliveries, ["match_id"], exclude_na, rename
    ).unionByName(
        aggregate_bowling_totals(deliveries, ["match_id"], exclude_na, rename),
        allowMissingColumns=True,
    )
    return (
        filter_to_dated_matches(scorecards.filter(F.col("player").isNotNull()), matches)
        .groupBy("player", "season")
        .agg(*(F.sum(name).alias(name) for name in BATTING_TOTALS + BOWLING_TOTALS))
    )


def aggregate_batting_innings(deliveries: DataFrame) -> DataFrame:
    """Aggregate ``runs`` and ``balls`` by ``batsman`` and innings, excluding null keys."""
    key_cols = ("batsman", *INNINGS_KEY)
    return (
        deliveries.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(
            metrics.sum_or_zero("batsman_runs").alias("runs"),
            metrics.balls().alias("balls"),
        )
    )

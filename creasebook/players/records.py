"""Player records: official figures, fielding, season leaders and team history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import NA, all_not_null, is_dismissal, is_valid_name
from creasebook.operators.enrich import filter_to_dated_matches
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import top_n_per_group
from creasebook.operators.totals import aggregate_season_totals
from creasebook.sources.scratch import materialize

# Dismissal kinds that the laws of cricket credit to the bowler.
BOWLER_DISMISSALS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)

# Extras that are charged to the bowler and require the ball to be bowled again.
ILLEGAL_BALLS = ("wides", "noballs")

# Dismissal kinds that involve a fielder, keyed by output column name.
FIELDER_DISMISSALS = {
    "catches": "caught",
    "stumpings": "stumped",
    "run_outs": "run out",
}


def compute_official_figures(deliveries: DataFrame) -> DataFrame:
    """Compute every player's figures under standard cricket scoring conventions.

    Unlike in the shortlists, wides do not count as balls faced, byes and run outs are not
    attributed to the bowler, and an out is counted against the dismissed player.
    """
    extra_type = F.coalesce("extras", F.lit(NA))
    dismissal_kind = F.col("dismissal_kind")
    is_illegal = extra_type.isin(*ILLEGAL_BALLS)
    batsman_runs = metrics.sum_or_zero("batsman_runs")
    bowler_extras = metrics.sum_or_zero(F.when(is_illegal, F.col("extra_runs")))

    def aggregate_by_role(role_col: str, **aggregates: Column) -> DataFrame:
        return (
            deliveries.filter(F.col(role_col) != NA)
            .groupBy(F.col(role_col).alias("player"))
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )

    batting = aggregate_by_role(
        "batsman", runs=batsman_runs, balls_faced=F.count_if(extra_type != "wides")
    )
    outs = aggregate_by_role(
        "player_dismissed",
        outs=F.count_if(is_dismissal() & (dismissal_kind != "retired hurt")),
    )
    bowling = aggregate_by_role(
        "bowler",
        balls_bowled=F.count_if(~is_illegal),
        runs_conceded=batsman_runs + bowler_extras,
        wickets=F.count_if(dismissal_kind.isin(*BOWLER_DISMISSALS)),
    )
    role_totals = batting.unionByName(outs, allowMissingColumns=True).unionByName(
        bowling, allowMissingColumns=True
    )
    metric_columns = role_totals.drop("player").columns
    return (
        role_totals.groupBy("player")
        .agg(*(metrics.sum_or_zero(name).alias(name) for name in metric_columns))
        .withColumns(
            {
                "batting_strike_rate": metrics.batting_strike_rate(
                    "runs", "balls_faced"
                ),
                "average": metrics.batting_average("runs", "outs"),
                "economy_rate": metrics.economy_rate("runs_conceded", "balls_bowled"),
            }
        )
    )


def compute_fielding_records(deliveries: DataFrame) -> DataFrame:
    """Count each fielder's dismissals by kind and the matches in which they occurred.

    Only a wicketkeeper can make a stumping, so any stumping sets ``is_keeper``.
    """
    dismissal_kind = F.col("dismissal_kind")
    return (
        deliveries.filter(
            dismissal_kind.isin(*FIELDER_DISMISSALS.values()) & is_valid_name("fielder")
        )
        .groupBy("fielder")
        .agg(
            *(
                F.count_if(dismissal_kind == kind).alias(name)
                for name, kind in FIELDER_DISMISSALS.items()
            ),
            F.count_distinct("match_id").alias("match_count"),
        )
        .withColumn("is_keeper", F.col("stumpings") > 0)
    )


def rank_season_leaders(
    deliveries: DataFrame, matches: DataFrame, n: int = 10
) -> DataFrame:
    """Rank each season's top ``n`` players by runs, by boundary runs and by wickets."""
    totals = (
        aggregate_season_totals(deliveries, matches, exclude_na=True)
        .select(
            "season",
            "player",
            F.col("total_runs").alias("runs"),
            F.col("total_boundary_runs").alias("boundary_runs"),
            F.col("total_wickets").alias("wickets"),
        )
        .unpivot(["season", "player"], None, "category", "total")
        .filter(F.col("total") > 0)
    )
    leaders = top_n_per_group(
        totals, ["season", "category"], [F.desc("total"), "player"], n
    )
    return leaders.select("season", "category", "rank", "player", "total")


def extract_lineups(deliveries: DataFrame) -> DataFrame:
    """Return the distinct ``player``, ``team`` and ``match_id`` rows for batters and bowlers."""
    return (
        deliveries.select("batsman", "batting_team", "match_id")
        .union(deliveries.select("bowler", "bowling_team", "match_id"))
        .toDF("player", "team", "match_id")
        .distinct()
    )


def extract_appearances(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the lineup rows with a non-null player, team, ``match_date`` and ``season``."""
    return filter_to_dated_matches(
        extract_lineups(deliveries).filter(
            all_not_null(["player", "team", "match_id"])
        ),
        matches,
    )


def build_team_history(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise each player's appearances by team.

    ``is_latest`` flags the most recent team, which is the one that may retain the player.
    """
    stints = materialize(
        extract_appearances(deliveries, matches)
        .groupBy("player", "team")
        .agg(
            F.count("*").alias("match_count"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        ),
        "team-stints",
    )
    latest_teams = stints.groupBy("player").agg(
        F.min_by("team", F.struct(-F.unix_date("last_date"), "team")).alias(
            "latest_team"
        )
    )
    return join_lookup(stints, latest_teams, ["player"]).select(
        *stints.columns, (F.col("team") == F.col("latest_team")).alias("is_latest")
    )

"""Team performance relative to the season average."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.operators.enrich import filter_to_dated_matches
from creasebook.operators.totals import NameMapper
from creasebook.sources.scratch import materialize

_TOTALS = ("balls", "runs", "wickets")

# Index name -> (discipline, metric, whether higher is better, shortlist to recommend).
# Ties between shortfalls go to the index listed first.
_INDEX_SPECS = {
    "scoring_index": ("batting", "runs", True, "aggressive_batters"),
    "losing_index": ("batting", "wickets", False, "anchor_batters"),
    "conceding_index": ("bowling", "runs", False, "economical_bowlers"),
    "striking_index": ("bowling", "wickets", True, "wicket_taking_bowlers"),
}


def compute_team_needs(
    deliveries: DataFrame, matches: DataFrame, name_mapper: NameMapper | None = None
) -> DataFrame:
    """Compute each team's runs and wickets per ball as a ratio of the season average.

    An index of 1 equals the season average. ``need`` is the shortlist recommended for the team's
    weakest index, even if that index is better than average. ``name_mapper`` remaps team names in
    the per-match aggregates.
    """
    per_match = deliveries.groupBy("match_id", "batting_team", "bowling_team").agg(
        metrics.balls().alias("balls"),
        metrics.sum_or_zero("total_runs").alias("runs"),
        metrics.dismissals().alias("wickets"),
    )
    if name_mapper:
        per_match = name_mapper(per_match)
    innings = materialize(filter_to_dated_matches(per_match, matches), "team-innings")

    def aggregate_by_season(prefix: str, *keys: Column) -> DataFrame:
        sum_exprs = (
            F.sum(name).cast("double").alias(f"{prefix}_{name}") for name in _TOTALS
        )
        return innings.groupBy("season", *keys).agg(*sum_exprs)

    batting_totals = aggregate_by_season("batting", F.col("batting_team").alias("team"))
    bowling_totals = aggregate_by_season("bowling", F.col("bowling_team").alias("team"))
    # Safe to broadcast: there is only one row per calendar year.
    season_totals = F.broadcast(aggregate_by_season("season"))

    index_cols, shortfalls = [], {}
    for index_name, (
        discipline,
        metric,
        higher_is_better,
        shortlist,
    ) in _INDEX_SPECS.items():
        # Cross-multiply so that each value needs a single division and rounding preserves ties.
        actual = F.col(f"{discipline}_{metric}") * F.col("season_balls")
        baseline = F.col(f"season_{metric}") * F.col(f"{discipline}_balls")
        index_cols.append(F.try_divide(actual, baseline).alias(index_name))
        shortfalls[shortlist] = F.try_divide(
            baseline - actual if higher_is_better else actual - baseline, baseline
        )
    max_shortfall = F.greatest(*shortfalls.values())
    need = F.coalesce(
        *(
            F.when(shortfall == max_shortfall, shortlist)
            for shortlist, shortfall in shortfalls.items()
        )
    )

    return (
        batting_totals.join(bowling_totals, ["season", "team"])
        .join(season_totals, "season")
        .select("team", "season", *index_cols, need.alias("need"))
    )

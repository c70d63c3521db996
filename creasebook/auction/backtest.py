"""Backtest the auction strategy by comparing each season's bid list with actual performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.auction.categories import (
    category_sort_order,
    entrants,
    standard_categories,
)
from creasebook.operators.enrich import filter_to_dated_matches
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import top_n_per_group, with_row_number
from creasebook.operators.totals import (
    BATTING_TOTALS,
    BOWLING_TOTALS,
    LISTED_TOTALS,
    aggregate_bowling_totals,
    build_listed_scorecards,
    with_batting_ratios,
    with_bowling_ratios,
    with_listed_ratios,
)
from creasebook.sources.scratch import materialize
from creasebook.thresholds import ShortlistThresholds

_SHORTLIST_KEYS = ["season", "category"]
_BATTING_COLUMNS = (*BATTING_TOTALS, *LISTED_TOTALS)


def backtest_shortlists(
    deliveries: DataFrame,
    matches: DataFrame,
    thresholds: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Build each season's shortlists using only data from earlier seasons.

    Each target row includes the player's ``balls`` and the ``actual_value`` of the category's metric
    in that season, plus ``others_median``, the median actual value of the qualifiers who were not
    shortlisted. The string 'NA' is never counted as a dismissal here.
    """
    season_totals = materialize(
        _aggregate_season_totals(deliveries, matches), "season-records"
    )
    # Safe to collect: there is only one value per calendar year.
    seasons = sorted(
        row.season for row in season_totals.select("season").distinct().collect()
    )
    later_seasons = F.filter(
        F.lit(seasons).cast("array<int>"), lambda season: season > F.col("season")
    )
    prior_totals = (
        season_totals.withColumn("season", F.explode(later_seasons))
        .groupBy("player", "season", "bats")
        .agg(F.count("*").alias("seasons_played"), *_sum_aggregations())
    )
    categories = standard_categories(thresholds)
    ranking_cols = ("player", "metric_value", "maximised", "minimised")
    qualifiers = entrants(_join_batting_and_bowling(prior_totals), categories).select(
        *_SHORTLIST_KEYS, *ranking_cols
    )

    outcome_structs = [
        F.struct(
            F.lit(category.name).alias("category"),
            F.col(f"total_balls_{'faced' if category.maximise else 'bowled'}").alias(
                "balls"
            ),
            F.col(category.metric.removeprefix("listed_"))
            .cast("double")
            .alias("actual_value"),
        )
        for category in categories
    ]
    actuals = (
        with_bowling_ratios(with_batting_ratios(season_totals))
        .select("player", "season", F.inline(F.array(*outcome_structs)))
        .filter("balls > 0")
    )
    candidates = materialize(
        qualifiers.join(actuals, ["player", *_SHORTLIST_KEYS], "left"), "backtest-field"
    )

    targets = top_n_per_group(
        candidates, _SHORTLIST_KEYS, category_sort_order(), thresholds.list_length
    )
    non_targets = join_lookup(
        candidates,
        targets.select(*_SHORTLIST_KEYS, "player"),
        [*_SHORTLIST_KEYS, "player"],
        "left_anti",
    )
    return targets.join(_compute_medians(non_targets), _SHORTLIST_KEYS, "left").select(
        *(*_SHORTLIST_KEYS, "rank", "player", "metric_value"),
        F.zeroifnull("balls").alias("balls"),
        *("actual_value", "others_median"),
    )


def _sum_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in (*_BATTING_COLUMNS, *BOWLING_TOTALS)]


def _aggregate_season_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate totals by ``player`` (including null), ``season`` and discipline (``bats`` flag)."""
    batting = build_listed_scorecards(deliveries, matches, exclude_na=True).filter(
        "season IS NOT NULL"
    )
    bowling = filter_to_dated_matches(
        aggregate_bowling_totals(deliveries, ["match_id"], exclude_na=True), matches
    )
    scorecards = batting.unionByName(bowling, allowMissingColumns=True)
    is_batting = F.col("total_balls_faced").isNotNull().alias("bats")
    return scorecards.groupBy("player", "season", is_batting).agg(*_sum_aggregations())


def _join_batting_and_bowling(totals: DataFrame) -> DataFrame:
    join_keys = ["player", "season"]
    batting = with_batting_ratios(
        totals.filter("bats").select(*join_keys, "seasons_played", *_BATTING_COLUMNS)
    )
    bowling = with_bowling_ratios(
        totals.filter("NOT bats").select(*join_keys, *BOWLING_TOTALS)
    )
    return with_listed_ratios(batting).join(bowling, join_keys, "full_outer")


def _compute_medians(non_targets: DataFrame) -> DataFrame:
    """Compute exact medians from row numbers, so that no group has to fit in a single task."""
    values = non_targets.select(*_SHORTLIST_KEYS, "player", "actual_value").dropna(
        subset="actual_value"
    )
    group_sizes = values.groupBy(*_SHORTLIST_KEYS).agg(F.count("*").alias("size"))
    ranked = with_row_number(
        values, _SHORTLIST_KEYS, ["actual_value", "player"], "position"
    )
    median_rows = join_lookup(ranked, group_sizes, _SHORTLIST_KEYS).filter(
        "2 * position BETWEEN size AND size + 2"
    )
    return median_rows.groupBy(*_SHORTLIST_KEYS).agg(
        F.avg("actual_value").alias("others_median")
    )

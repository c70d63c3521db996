"""Next-season strike rate forecasts for regular batters."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.models.evaluation import (
    PREDICTION_DECIMALS,
    EvaluatedPredictions,
    compute_held_out_error,
    squared_error,
)
from creasebook.models.scoring_level import ScoringLevels
from creasebook.operators.enrich import filter_to_dated_matches
from creasebook.sources.scratch import materialize

# Hyperparameter grids: the yearly decay of a season's weight, and the number of league-average
# balls added to each record as a prior. The first value of each is used without validation data.
_DECAY_GRID = (0.85, 1.0, 0.7)
_PRIOR_BALLS_GRID = (150, 50, 400, 1000)


def next_season_forecast(
    deliveries: DataFrame,
    matches: DataFrame,
    min_balls: int = 30,
    min_prior_balls: int = 120,
) -> EvaluatedPredictions:
    """Forecast the latest season's strike rates from earlier seasons, alongside the actual values.

    A forecast is the league's projected rate plus the batter's historical edge over the league,
    with older seasons down-weighted and small samples shrunk towards zero edge. Decay and shrinkage
    are tuned by grid search on the last *training* season, so the held-out season does not leak.
    """
    match_totals = deliveries.groupBy("batsman", "match_id").agg(
        metrics.balls().alias("balls"),
        metrics.sum_or_zero("batsman_runs").alias("runs"),
    )
    season_totals = materialize(
        filter_to_dated_matches(match_totals, matches)
        .groupBy("batsman", "season")
        .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")),
        "batting-seasons",
    )
    levels = ScoringLevels.of(season_totals)
    held_out_season = levels.latest
    train_levels = levels.before(levels.latest)
    is_regular = (F.col("balls") >= min_balls) & (
        F.col("prior_balls") >= min_prior_balls
    )
    actual = F.col("actual_strike_rate")

    tuning_levels = train_levels.before(train_levels.latest)
    validation_df = _build_decayed_history(
        season_totals, tuning_levels, train_levels.latest
    ).filter(is_regular)
    param_grid = list(product(range(len(_DECAY_GRID)), _PRIOR_BALLS_GRID))
    validation_rate = tuning_levels.projected(train_levels.latest)
    losses = validation_df.agg(
        *(
            metrics.sum_or_zero(
                squared_error(actual, _forecast_strike_rate(validation_rate, *params))
            )
            for params in param_grid
        )
    ).first()
    best_params = min(
        param_grid, key=lambda params: float(f"{losses[param_grid.index(params)]:.9g}")
    )

    forecasts = (
        _build_decayed_history(season_totals, train_levels, held_out_season)
        .filter(is_regular)
        .withColumn(
            "forecast_strike_rate",
            _forecast_strike_rate(
                train_levels.projected(held_out_season), *best_params
            ),
        )
        .select(
            "batsman", "prior_strike_rate", "actual_strike_rate", "forecast_strike_rate"
        )
    )
    error = compute_held_out_error(
        f"strike rates of {held_out_season}",
        forecasts,
        squared_error(actual, F.col("forecast_strike_rate")),
        squared_error(actual, 100 * train_levels.overall()),
    )
    return EvaluatedPredictions(forecasts, error)


def _build_decayed_history(
    season_totals: DataFrame, prior_levels: ScoringLevels, target_season: int
) -> DataFrame:
    """Aggregate each batter's ``target_season`` stats and weighted history for each decay rate."""
    balls = F.col("balls")
    runs = F.col("runs")
    seasons_ago = target_season - F.col("season")

    def sum_prior(value: Column) -> Column:
        return F.sum(F.when(seasons_ago > 0, value))

    def sum_target(value: Column) -> Column:
        return F.sum(F.when(seasons_ago == 0, value))

    def sum_decayed(value: Column) -> Column:
        return F.array(
            *(
                sum_prior(F.pow(F.lit(decay), seasons_ago - 1) * value)
                for decay in _DECAY_GRID
            )
        )

    return (
        season_totals.filter(F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(
            sum_target(balls).alias("balls"),
            sum_prior(balls).alias("prior_balls"),
            metrics.batting_strike_rate(sum_prior(runs), sum_prior(balls)).alias(
                "prior_strike_rate"
            ),
            metrics.batting_strike_rate(sum_target(runs), sum_target(balls)).alias(
                "actual_strike_rate"
            ),
            sum_decayed(balls).alias("weighted_balls"),
            sum_decayed(runs - balls * prior_levels.by_season()).alias("weighted_edge"),
        )
    )


def _forecast_strike_rate(
    league_rate: float, decay_index: int, prior_balls: int
) -> Column:
    edge = F.col("weighted_edge")[decay_index] / (
        F.col("weighted_balls")[decay_index] + prior_balls
    )
    return F.round(
        F.greatest(100 * (league_rate + edge), F.lit(0.0)), PREDICTION_DECIMALS
    )

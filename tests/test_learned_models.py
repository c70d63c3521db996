"""Tests for the ML models: held-out accuracy, absence of data leakage, and reproducibility."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasebook.models import queries
from creasebook.models.chase import chase_win_probability
from creasebook.models.evaluation import (
    HELD_OUT_ERROR_TABLE,
    EvaluatedPredictions,
    HeldOutError,
)
from creasebook.models.expected_runs import expected_runs
from creasebook.models.forecast import next_season_forecast
from creasebook.models.styles import cluster_batting_styles
from creasebook.models.valuation import fit_auction_value_model
from creasebook.operators.enrich import with_season
from creasebook.operators.sql import (
    BATTING_STYLES,
    IS_DISMISSAL,
    PHASE,
    BALLS_WITH_SEASON,
)
from creasebook.sources.league import LeagueReader
from tests.builders import make_deliveries_df, make_matches_df, make_yearly_matches
from tests.comparison import assert_matches_sql, assert_rows_equal

REGULARS_SQL = f"""
    SELECT batsman, 100 * avg(hit) FILTER (season < 2020) AS prior_strike_rate,
        100 * avg(hit) FILTER (season = 2020) AS actual_strike_rate
    FROM (SELECT *, coalesce(batsman_runs, 0) AS hit FROM {BALLS_WITH_SEASON})
    WHERE batsman IS NOT NULL GROUP BY batsman
    HAVING count(*) FILTER (season = 2020) >= 30 AND count(*) FILTER (season < 2020) >= 120"""

LATEST_PHASES_SQL = f"""
    SELECT batsman, {PHASE} AS phase, count(*) AS balls, sum(batsman_runs)::BIGINT AS runs
    FROM {BALLS_WITH_SEASON}
    WHERE season = 2020 AND batsman IS NOT NULL AND batsman_runs IS NOT NULL
        AND inning IN (1, 2) AND "over" BETWEEN 0 AND 19
    GROUP BY ALL"""

LATEST_CHASES_SQL = f"""
    WITH balls AS (
        SELECT *, coalesce(total_runs, 0) AS runs FROM {BALLS_WITH_SEASON}
        WHERE season = 2020 AND "over" IS NOT NULL AND inning IN (1, 2))
    SELECT match_id, next_over AS "over",
        1 + sum(if(inning = 1, runs, if(balls.over < next_over, -runs, 0)))::BIGINT AS runs_needed,
        count(*) FILTER (inning = 2 AND balls.over < next_over AND {IS_DISMISSAL}) AS wickets_down,
        sum(if(inning = 2, runs, -runs)) > 0 AS chase_won
    FROM (SELECT DISTINCT match_id, "over" AS next_over FROM balls WHERE inning = 2)
    JOIN balls USING (match_id) GROUP BY match_id, next_over HAVING min(inning) = 1"""


@pytest.fixture(scope="module")
def large(spark, large_dir):
    return LeagueReader(spark, large_dir)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return LeagueReader(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return LeagueReader(spark, odd_dir)


@pytest.fixture
def reported(large, warehouse, capsys):
    """Provide a runner that returns a model query's predictions and held-out error.

    The runner also asserts that the query printed the error it stored.
    """

    def run_query(query):
        predictions_df = query(large.spark, large.folder, warehouse.folder)
        (error,) = (
            HeldOutError(*row)
            for row in warehouse[HELD_OUT_ERROR_TABLE].read().collect()
        )
        assert str(error) in capsys.readouterr().out
        return EvaluatedPredictions(predictions_df, error)

    return run_query


def set_sixes_where(league, condition):
    """Return repartitioned deliveries with non-null runs set to six where ``condition`` holds."""
    run_overrides = {
        column: F.when(F.expr(condition) & F.col(column).isNotNull(), 6).otherwise(
            F.col(column)
        )
        for column in ("batsman_runs", "total_runs")
    }
    return (
        with_season(league.deliveries, league.matches)
        .withColumns(run_overrides)
        .repartition(3)
    )


def rms(values):
    return math.sqrt(np.mean(np.square(values)))


def test_forecasts_outperform_league_average_baseline(reported):
    result = reported(queries.next_season_forecast)
    predictions_pdf = result.predictions.toPandas()
    assert result.error.examples == len(predictions_pdf) >= 200
    residuals = (
        predictions_pdf.forecast_strike_rate - predictions_pdf.actual_strike_rate
    )
    assert result.error.model == pytest.approx(rms(residuals))
    assert result.error.model <= 0.9 * result.error.baseline


def test_forecasts_have_no_leakage_from_held_out_season(sample):
    original_df = next_season_forecast(sample.deliveries, sample.matches).predictions
    perturbed_df = next_season_forecast(
        set_sixes_where(sample, "season = 2020"), sample.matches
    ).predictions
    assert sorted(original_df.drop("actual_strike_rate").collect()) == sorted(
        perturbed_df.drop("actual_strike_rate").collect()
    )


def test_expected_runs_are_close_to_actual_totals_per_phase(reported):
    result = reported(queries.expected_runs_model)
    assert result.error.examples == result.predictions.agg(F.sum("balls")).first()[0]
    phase_totals = (
        result.predictions.groupBy("phase").sum("runs", "expected_runs").collect()
    )
    assert len(phase_totals) == 3
    for _, actual_runs, predicted_runs in phase_totals:
        assert predicted_runs == pytest.approx(actual_runs, rel=0.05)
    assert result.error.model < result.error.baseline


def test_expected_runs_have_no_leakage_from_held_out_season(sample):
    original_df = expected_runs(sample.deliveries, sample.matches).predictions.drop(
        "runs"
    )
    perturbed_df = expected_runs(
        set_sixes_where(sample, "season = 2020"), sample.matches
    ).predictions
    assert_rows_equal(
        perturbed_df.drop("runs"), [tuple(row) for row in original_df.collect()]
    )


def test_chase_probabilities_have_low_brier_score_and_are_calibrated(reported):
    result = reported(queries.chase_win_probability)
    predictions_pdf = result.predictions.toPandas()
    assert result.error.model == pytest.approx(
        rms(predictions_pdf.win_probability - predictions_pdf.chase_won)
    )
    assert result.error.model**2 <= 0.19
    for _, bin_pdf in predictions_pdf.groupby(
        np.minimum(predictions_pdf.win_probability // 0.25, 3)
    ):
        assert bin_pdf.chase_won.mean() == pytest.approx(
            bin_pdf.win_probability.mean(), abs=0.1
        )


def test_chase_probability_has_no_leakage_from_current_or_later_overs(sample):
    def predict_through_over_ten(deliveries_df):
        predictions_df = chase_win_probability(
            deliveries_df, sample.matches
        ).predictions
        rows = predictions_df.where("over <= 10").collect()
        return {(row.match_id, row.over): row.win_probability for row in rows}

    perturbed_df = set_sixes_where(
        sample, "season = 2020 AND inning = 2 AND over >= 10"
    )
    assert predict_through_over_ten(perturbed_df) == pytest.approx(
        predict_through_over_ten(sample.deliveries), abs=2e-6
    )


@pytest.mark.parametrize(
    ("model", "facts", "most"),
    [
        (next_season_forecast, REGULARS_SQL, 1e300),
        (expected_runs, LATEST_PHASES_SQL, 1e300),
        (chase_win_probability, LATEST_CHASES_SQL, 1),
    ],
    ids=["forecast", "expected runs", "chase"],
)
def test_edge_case_rows_produce_exact_aggregates_and_finite_predictions(
    odd, model, facts, most
):
    predictions_df = model(odd.deliveries, odd.matches).predictions
    assert_matches_sql(
        predictions_df.drop(predictions_df.columns[-1]), odd.folder, facts
    )
    assert all(0 <= row[-1] <= most for row in predictions_df.collect())


def test_first_season_falls_back_to_default_predictions(spark):
    ball = {"match_id": 2020, "over": 0, "ball": 1, "batsman": "A", "batsman_runs": 1}
    deliveries_df = make_deliveries_df(
        spark, [ball | {"inning": 1}, ball | {"inning": 2}]
    )
    matches_df = make_matches_df(spark, make_yearly_matches(2020))
    assert (
        chase_win_probability(deliveries_df, matches_df)
        .predictions.first()
        .win_probability
        == 0.5
    )
    assert_rows_equal(
        expected_runs(deliveries_df, matches_df).predictions,
        [("A", "powerplay", 2, 2, 2.5)],
    )


def test_estimated_values_outperform_average_price_baseline(reported):
    result = reported(queries.auction_value_model)
    predictions_pdf = result.predictions.toPandas()
    assert (
        np.isfinite(predictions_pdf.estimated_value).all()
        and (predictions_pdf.estimated_value > 0).all()
    )
    labelled_pdf = predictions_pdf.dropna()
    log_residuals = np.log(labelled_pdf.estimated_value / labelled_pdf.auction_value)
    assert result.error.model == pytest.approx(rms(log_residuals))
    assert result.error.model <= 0.7 * np.log(labelled_pdf.auction_value).std()


def test_estimated_value_has_no_leakage_from_own_label(sample):
    def estimate_values(player_values_df):
        predictions_df = fit_auction_value_model(
            sample.deliveries, player_values_df
        ).predictions
        return dict(
            predictions_df.dropna().select("player", "estimated_value").collect()
        )

    original_estimates = estimate_values(sample.player_values)
    target_player = min(original_estimates)
    inflated_value = F.when(F.col("player") == target_player, 1e9).otherwise(
        F.col("auction_value")
    )
    perturbed_estimates = estimate_values(
        sample.player_values.withColumn("auction_value", inflated_value)
    )
    assert perturbed_estimates[target_player] == original_estimates[target_player]
    assert perturbed_estimates != original_estimates


def test_valuation_requires_minimum_labelled_players(odd):
    below_minimum_rows = fit_auction_value_model(
        odd.deliveries, odd.player_values
    ).predictions.collect()
    assert below_minimum_rows and all(
        row.estimated_value is None for row in below_minimum_rows
    )
    predictions_df = fit_auction_value_model(
        odd.deliveries, odd.player_values, min_labelled=5
    ).predictions
    assert all(0 < row.estimated_value < math.inf for row in predictions_df.collect())


def test_valuation_predicts_same_price_when_labels_are_constant(odd):
    constant_values_df = odd.player_values.withColumn("auction_value", F.lit(50.0))
    for row in fit_auction_value_model(
        odd.deliveries, constant_values_df
    ).predictions.collect():
        assert row.estimated_value == pytest.approx(50)


def test_style_clusters_are_compact_converged_and_deterministic(large):
    clusters_df = cluster_batting_styles(large.deliveries)
    assert_matches_sql(
        clusters_df.drop("style"), large.folder, f"FROM {BATTING_STYLES}"
    )
    rows = sorted(clusters_df.collect())
    assert rows == sorted(
        cluster_batting_styles(large.deliveries.repartition(3)).collect()
    )

    features = np.array([row[1:5] for row in rows])
    labels = np.array([row.style for row in rows])
    scaled_features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(3)]
    )
    squared_distances = np.square(scaled_features[:, None] - centroids).sum(2)
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.98
    assert (
        np.square(scaled_features - centroids[labels]).sum()
        <= 0.75 * np.square(scaled_features).sum()
    )
    assert list(np.argsort(centroids[:, 1] + centroids[:, 2])) == [0, 1, 2]


@pytest.mark.parametrize("hitters", [{}, {"": 4}, {"": 4, "NA": 6}])
def test_distinct_batters_get_own_clusters_among_many_duplicate_points(spark, hitters):
    runs_by_batsman = (
        {f"Blocker {index}": 0 for index in range(200)} | hitters | {None: 6}
    )
    deliveries_df = make_deliveries_df(
        spark,
        [
            {"batsman": name, "batsman_runs": runs}
            for name, runs in runs_by_batsman.items()
        ],
    )
    cluster_sizes_df = (
        cluster_batting_styles(deliveries_df, min_balls=1).groupBy("style").count()
    )
    assert_rows_equal(cluster_sizes_df, list(enumerate([200] + [1] * len(hitters))))

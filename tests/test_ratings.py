"""Compare the ratings with a NumPy reference that iterates their equations to convergence."""

import numpy as np
import pytest

from creasebook.models.ratings import (
    fit_opposition_adjusted_ratings,
    fit_team_strength_ratings,
)
from creasebook.operators import fixed_point
from creasebook.sources.league import LeagueReader
from tests.builders import make_deliveries_df, make_matches_df
from tests.volumes import get_executed_plan_nodes, count_shuffled_rows


def assert_player_ratings(deliveries_df):
    matchups_df = deliveries_df.select("batsman", "bowler", "batsman_runs").filter(
        "batsman_runs >= 0"
    )
    matchup_counts = matchups_df.dropna().groupBy(matchups_df.columns).count().collect()
    batsmen, bowlers, runs_per_ball, ball_counts = map(np.array, zip(*matchup_counts))
    runs = runs_per_ball * ball_counts
    encodings = [np.unique(names, return_inverse=True) for names in (batsmen, bowlers)]
    ratings = [np.ones(len(names)) for names, _ in encodings]
    for side in [0, 1] * 5000:
        player_idx, opponent_idx = encodings[side][1], encodings[1 - side][1]
        weighted_balls = np.bincount(
            player_idx, ball_counts * ratings[1 - side][opponent_idx]
        )
        normalized_runs = np.bincount(player_idx, runs) * ball_counts.sum() / runs.sum()
        ratings[side] = (normalized_runs + 120) / (weighted_balls + 120)

    expected = {
        (name, discipline, total_balls, total_runs): rating
        for discipline, (names, player_idx), side_ratings in zip(
            ("batting", "bowling"), encodings, ratings
        )
        for name, total_balls, total_runs, rating in zip(
            names,
            np.bincount(player_idx, ball_counts),
            np.bincount(player_idx, runs),
            side_ratings,
        )
    }
    actual = {
        row[:4]: row.rating
        for row in fit_opposition_adjusted_ratings(deliveries_df).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-3)


def assert_team_strengths(matches_df):
    match_rows = (
        matches_df.select("match_id", "team1", "team2", "winner")
        .dropna()
        .distinct()
        .collect()
    )
    results = [
        (winner, a if winner == b else b)
        for _, a, b, winner in match_rows
        if a != b and winner in (a, b)
    ]
    teams = sorted({team for result in results for team in result})
    win_counts = np.zeros((len(teams), len(teams)))
    for winner, loser in results:
        win_counts[teams.index(winner), teams.index(loser)] += 1
    match_counts = win_counts + win_counts.T
    strength = np.ones(len(teams))
    for _ in range(20_000):
        weighted_matches = (match_counts / np.add.outer(strength, strength)).sum(1)
        strength = (win_counts.sum(1) + 5) / (10 / (strength + 1) + weighted_matches)

    actual = {
        row[:3]: row.strength for row in fit_team_strength_ratings(matches_df).collect()
    }
    expected = dict(zip(zip(teams, match_counts.sum(1), win_counts.sum(1)), strength))
    assert actual == pytest.approx(expected, rel=0.01)


def test_player_ratings_match_reference(spark, sample_dir):
    assert_player_ratings(LeagueReader(spark, sample_dir).deliveries)


def test_player_ratings_with_edge_case_rows_and_tightly_coupled_players(spark, odd_dir):
    isolated_pair_rows = [
        {"batsman": "Only Bat", "bowler": "Only Ball", "batsman_runs": 6}
    ] * 5000
    edge_case_df = LeagueReader(spark, odd_dir).deliveries.filter(
        "NOT batsman <=> 'Huge'"
    )
    assert_player_ratings(
        edge_case_df.union(make_deliveries_df(spark, isolated_pair_rows))
    )


@pytest.mark.usefixtures("many_tasks")
def test_player_rating_iteration_does_not_shuffle_matchups(spark, monkeypatch):
    shuffled_row_counts = []

    def run_single_iteration(start, step, tolerance):
        shuffled_row_counts.append(
            count_shuffled_rows(get_executed_plan_nodes(step(start)))
        )
        return start

    monkeypatch.setattr(fixed_point, "solve", run_single_iteration)
    name_exprs = "string(id div 100) AS batsman", "string(id % 100) AS bowler"
    fit_opposition_adjusted_ratings(
        spark.range(10_000).selectExpr(*name_exprs, "1 AS batsman_runs")
    )
    assert shuffled_row_counts[0] < 2500


def test_player_ratings_are_empty_when_no_runs_are_scored(spark):
    dot_balls_df = make_deliveries_df(
        spark, [{"batsman": "A", "bowler": "B", "batsman_runs": 0}]
    )
    assert fit_opposition_adjusted_ratings(dot_balls_df).collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_team_strengths_match_reference(spark, request, folder):
    assert_team_strengths(LeagueReader(spark, request.getfixturevalue(folder)).matches)


def test_team_strengths_with_strictly_ordered_teams(spark):
    match_rows = [
        {"match_id": match_id, "team1": a, "team2": b, "winner": a}
        for a, b in zip("ABCD", "BCDE")
        for match_id in range(300)
    ]
    assert_team_strengths(make_matches_df(spark, match_rows))

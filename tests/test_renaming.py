"""Test that name resolution runs on aggregates and matches per-delivery resolution."""

import pytest

from creasebook.auction import spending
from creasebook.quality.cleaning import People, compute_clean_career_stats
from tests.builders import (
    make_full_match_deliveries,
    make_matches_df,
    make_yearly_matches,
    make_table_df,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def league(spark):
    deliveries_df = make_full_match_deliveries(spark, 3)
    matches_df = make_matches_df(spark, make_yearly_matches(2018, 2019, 2020))
    return (
        deliveries_df.withColumn("match_id", deliveries_df.match_id + 2018),
        matches_df,
    )


@pytest.fixture
def renamed_rows(monkeypatch):
    row_counts, original_rename = [], People.rename

    def rename_spy(people, df):
        row_counts.append(df.count())
        return original_rename(people, df)

    monkeypatch.setattr(People, "rename", rename_spy)
    return row_counts


def test_spending_limits_resolve_names_on_scorecards_not_deliveries(
    spark, league, renamed_rows
):
    empty_dfs = (
        make_table_df(spark, name, [])
        for name in ("player_values", "unavailable_players")
    )
    limits_df = spending.player_spending_limits(*league, *empty_dfs)
    assert {row.player for row in limits_df.collect()} == {"Archer", "Brook", "Cummins"}
    assert max(renamed_rows) == 9


def test_misspelt_duplicate_counts_once_and_only_its_over_is_renamed(
    league, renamed_rows
):
    deliveries_df, matches_df = league
    first_ball_df = deliveries_df.filter(
        "match_id = 2018 AND inning = 1 AND over = 0 AND ball = 1"
    )
    stats_df = compute_clean_career_stats(
        deliveries_df.union(first_ball_df.replace("Archer", "Archar")), matches_df
    )
    batters_df = stats_df.select(
        "player", "total_balls_faced", "outs", "seasons_played"
    ).dropna()
    assert_rows_equal(
        batters_df, [(name, 240, 0, 3) for name in ("Archer", "Brook", "Cummins")]
    )
    # Rows per rename call: the over containing the duplicate, the batter-season aggregates
    # (including the misspelt name), and the bowler aggregates.
    assert renamed_rows == [7, 10, 2]

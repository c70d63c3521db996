"""Test shortlists and reports against hand-computed results for twelve deliveries."""

from datetime import date

import pytest

from creasebook.auction import shortlists
from creasebook.operators import enrich
from creasebook.reports import league, venues
from tests.builders import make_deliveries_df, make_matches_df
from tests.comparison import assert_rows_equal

MATCH_COLUMNS = "match_id match_city match_date match_venue".split()
MATCHES = [
    (1, "Kolkata", date(2008, 4, 20), "Eden Gardens"),
    (2, "Mumbai", date(2009, 5, 1), "North Oval"),
    (3, "Kolkata", date(2010, 4, 10), "Eden Gardens"),
    (4, "NA", date(2010, 12, 31), "eden gardens"),
    (5, None, date(2011, 1, 1), "South Oval"),
]

BALL_COLUMNS = (
    """match_id batsman bowler batsman_runs extra_runs total_runs dismissal_kind
    batting_team bowling_team""".split()
)
BALLS = [
    (1, "A", "B", 4, 0, 4, None, "X", "Y"),
    (1, "A", "B", 0, 0, 0, "caught", "X", "Y"),
    (1, "B", "A", 6, 0, 6, "NA", "Y", "X"),
    (1, "B", "A", 0, 1, 1, "NA", "Y", "X"),
    (2, "A", "B", 6, 0, 6, None, "X", "Y"),
    (2, "A", "C", 0, 4, 4, "NA", "X", "Y"),
    (2, "B", "A", 1, 0, 1, "run out", "Y", "X"),
    (3, "A", "B", 5, 0, 5, None, "X", "Y"),
    (3, "C", "D", 2, 0, 2, None, "Y", "X"),
    (4, "C", "D", 0, 0, 0, None, "Y", "X"),
    (99, "A", "B", 4, 0, 4, "bowled", "X", "Y"),
    (3, "C", "D", None, None, None, None, "Y", "X"),
]


@pytest.fixture(scope="module")
def matches(spark):
    return make_matches_df(spark, [dict(zip(MATCH_COLUMNS, row)) for row in MATCHES])


@pytest.fixture(scope="module")
def balls(spark):
    return make_deliveries_df(spark, [dict(zip(BALL_COLUMNS, row)) for row in BALLS])


def assert_ordered_rows(result_df, *expected_rows):
    assert_rows_equal(result_df, list(expected_rows), ordered=True)


def test_aggressive_batters_count_every_row_as_ball_faced(balls):
    result_df = shortlists.aggressive_batters(balls, min_balls=3)
    assert_ordered_rows(
        result_df, ("A", 19, 6, 1900 / 6), ("B", 7, 3, 700 / 3), ("C", 2, 3, 200 / 3)
    )


@pytest.mark.parametrize(("exclude_na", "outs"), [(False, 2), (True, 1)])
def test_anchor_batters_exclude_deliveries_with_unknown_match_id(
    balls, matches, exclude_na, outs
):
    result_df = shortlists.anchor_batters(
        balls, matches, min_balls=3, exclude_na=exclude_na
    )
    assert_ordered_rows(result_df, ("A", 15, 5, outs, 300.0, 15 / outs))


def test_hard_hitters_count_only_fours_and_sixes_off_the_bat(balls, matches):
    assert_ordered_rows(shortlists.hard_hitters(balls, matches), ("A", 8, 6, 14))
    boundary_share_df = shortlists.boundary_share_hitters(balls, matches, min_balls=3)
    assert_ordered_rows(boundary_share_df, ("A", 19, 14, 14 / 19))


def test_economy_rate_includes_extras(balls):
    result_df = shortlists.economical_bowlers(balls, min_balls=3)
    assert_ordered_rows(
        result_df, ("D", 3, 2, 4.0), ("A", 3, 8, 16.0), ("B", 5, 19, 22.8)
    )


def test_na_string_counts_as_wicket_unless_excluded(balls):
    with_na_df = shortlists.wicket_taking_bowlers(balls, min_balls=3)
    assert_ordered_rows(
        with_na_df, ("A", 3, 3, 1.0), ("B", 5, 2, 2.5), ("D", 3, 0, None)
    )
    without_na_df = shortlists.wicket_taking_bowlers(
        balls, min_balls=3, exclude_na=True
    )
    assert_ordered_rows(
        without_na_df, ("B", 5, 2, 2.5), ("A", 3, 1, 3.0), ("D", 3, 0, None)
    )


def test_all_rounders_must_meet_batting_and_bowling_thresholds(balls):
    result_df = shortlists.all_rounders(balls, min_balls_faced=3, min_balls_bowled=3)
    assert_ordered_rows(
        result_df, ("A", 19, 6, 1900 / 6, 3, 3, 1.0), ("B", 7, 3, 700 / 3, 5, 2, 2.5)
    )


def test_league_reports(balls, matches):
    labelled_df = enrich.with_ball_result(balls)
    assert_ordered_rows(league.host_city_count(matches), (3,))
    assert_ordered_rows(league.boundary_dot_totals(labelled_df), (6, 2))
    assert_ordered_rows(league.boundaries_by_team(labelled_df), ("X", 5), ("Y", 1))
    assert_ordered_rows(league.dot_balls_by_team(labelled_df), ("X", 1), ("Y", 1))
    assert_ordered_rows(
        league.top_extras_bowlers(balls), ("C", 4), ("A", 1), ("B", 0), ("D", 0)
    )
    assert_rows_equal(
        league.dismissals_by_kind(balls), [("bowled", 1), ("caught", 1), ("run out", 1)]
    )


def test_venue_reports_agree_when_aggregating_before_or_after_join(balls, matches):
    joined_scoring_df = venues.aggregate_scoring_by_venue_year(
        enrich.with_venue(balls, matches)
    )
    for scoring_df in joined_scoring_df, venues.aggregate_scoring_by_match(
        balls, matches
    ):
        venue_runs_df = venues.runs_by_venue(scoring_df)
        assert_ordered_rows(
            venue_runs_df, ("Eden Gardens", 18), ("North Oval", 11), ("eden gardens", 0)
        )
        assert_ordered_rows(
            venues.venue_runs_by_year(scoring_df), (2008, 11), (2010, 7)
        )
        assert_ordered_rows(
            venues.venue_runs_by_year(scoring_df, "North Oval"), (2009, 11)
        )


def test_duplicate_match_id_fans_out_venue_join_but_not_season_join(
    spark, balls, matches
):
    duplicated_matches_df = matches.union(
        make_matches_df(spark, [{"match_id": 4, "match_date": date(2007, 1, 1)}])
    )
    edge_case_df = balls.filter("match_id IN (4, 99)")
    seasons_df = enrich.with_season(edge_case_df, duplicated_matches_df).select(
        "match_id", "season"
    )
    assert_rows_equal(seasons_df, [(4, 2007), (99, None)])
    joined_df = enrich.venue_deliveries(
        edge_case_df, enrich.match_places(duplicated_matches_df)
    )
    assert_rows_equal(
        joined_df.select("season", "match_venue"),
        [(2007, "eden gardens"), (2007, None)],
    )

"""Test thresholds, tie-breaking and null handling in auction shortlists, and purse allocation."""

from collections import defaultdict
from datetime import date

import pytest

from creasebook.auction import (
    bargains,
    bid_lists,
    categories,
    shortlists,
    specialists,
    spending,
)
from creasebook.auction.retention import find_retention_candidates
from creasebook.operators.totals import compute_career_stats
from creasebook.reports.teams import compute_team_needs
from creasebook.sources.league import LeagueReader
from creasebook.thresholds import BASE_PRICE, ShortlistThresholds
from tests.builders import (
    make_deliveries_df,
    make_df,
    make_matches_df,
    make_yearly_matches,
    make_table_df,
)
from tests.comparison import assert_rows_equal

YEARS = (2008, 2009, 2010)


def batting(name, n_balls, runs=0, outs=0, years=YEARS):
    """Build ``n_balls`` delivery rows for one batter, spread across ``years``.

    All runs are scored on the first delivery, and the first ``outs`` deliveries are dismissals.
    """
    return [
        {
            "match_id": years[i % len(years)],
            "batsman": name,
            "batsman_runs": 0 if i else runs,
            "dismissal_kind": "bowled" if i < outs else None,
        }
        for i in range(n_balls)
    ]


def names(df):
    return [row[0] for row in df.collect()]


def make_player_values_df(spark, **prices):
    return make_df(spark, list(prices.items()), "player string, auction_value double")


@pytest.fixture(scope="module")
def matches(spark):
    return make_matches_df(spark, make_yearly_matches(*YEARS))


def test_min_balls_threshold_is_inclusive(spark):
    rows = batting("Just", 500) + batting("Short", 499) + batting("Part Timer", 500)
    rows += [{"bowler": "Just"}] * 300 + [{"bowler": "Short"}] * 500
    deliveries_df = make_deliveries_df(spark, rows + [{"bowler": "Part Timer"}] * 299)
    assert names(shortlists.aggressive_batters(deliveries_df)) == [
        None,
        "Just",
        "Part Timer",
    ]
    assert names(shortlists.economical_bowlers(deliveries_df)) == ["Short", None]
    assert names(shortlists.all_rounders(deliveries_df)) == ["Just"]


def test_anchor_batters_applies_thresholds_and_ranks_undismissed_first(spark, matches):
    deliveries_df = make_deliveries_df(
        spark,
        batting("On The Mark", 500, runs=650, outs=1)
        + batting("Too Slow", 500, runs=649, outs=1)
        + batting("Too New", 500, runs=900, outs=1, years=YEARS[:2])
        + batting("Unbeaten", 500, runs=700),
    )
    assert names(shortlists.anchor_batters(deliveries_df, matches)) == [
        "Unbeaten",
        "On The Mark",
    ]


def test_ties_at_cutoff_are_broken_by_code_point(spark):
    tied_names = [*"ABCDEFGH", "a", "Ｆ", "\U0001d406", None]
    deliveries_df = make_deliveries_df(
        spark, [row for name in reversed(tied_names) for row in batting(name, 1, 4)]
    )
    assert (
        names(shortlists.aggressive_batters(deliveries_df, min_balls=1))
        == tied_names[:10]
    )


def test_unavailable_players_are_replaced_by_next_ranked(spark, matches):
    scores = {None: 9, "A": 6, "B": 4, "C": 2, "D": 1}
    deliveries_df = make_deliveries_df(
        spark, [batting(name, 1, runs)[0] for name, runs in scores.items()]
    )
    targets_df = bid_lists.build_available_auction_targets(
        compute_career_stats(deliveries_df, matches),
        make_table_df(
            spark,
            "unavailable_players",
            [{"player": "A"}, {"player": "A"}, {"player": "b"}],
        ),
        make_player_values_df(spark, B=50.0),
        [categories.aggressive_batter_category(min_balls=1)],
        n=2,
        priority_places=1,
    )
    expected = [(1, "B", 400.0, True, 50.0), (2, "C", 200.0, False, None)]
    assert_rows_equal(targets_df.drop("category"), expected)


def test_tied_value_picks_do_not_dominate_each_other(spark):
    candidates = {
        "Cheap": (1, 20.0),
        "Twin": (1, 20.0),
        "Dearer": (1, 30.0),
        "Star": (6, 90.0),
    }
    candidates |= {"Worse": (4, 90.0), "Unpriced": (9, float("nan"))}
    deliveries_df = make_deliveries_df(
        spark, [batting(name, 1, runs)[0] for name, (runs, _) in candidates.items()]
    )
    values_df = make_player_values_df(
        spark, **{name: price for name, (_, price) in candidates.items()}
    )
    picks_df = bargains.find_value_picks(
        deliveries_df, values_df, make_table_df(spark, "unavailable_players", []), 1
    )
    assert sorted(names(picks_df.select("player"))) == ["Cheap", "Star", "Twin"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_no_target_combination_exceeds_purse(spark, request, folder):
    reader = LeagueReader(spark, request.getfixturevalue(folder))
    limits = spending.player_spending_limits(
        reader.deliveries,
        reader.matches,
        reader.player_values,
        reader.unavailable_players,
        5000,
        places=2,
    ).collect()

    players = [row.player for row in limits]
    assert len(players) == len(set(players))
    assert not set(players) & {None, *names(reader.unavailable_players)}
    assert min(row.spending_limit for row in limits) >= BASE_PRICE

    limits_by_category = defaultdict(list)
    for row in limits:
        limits_by_category[row.category].append(row.spending_limit)
    max_squad_cost = sum(
        sum(sorted(prices)[-2:]) for prices in limits_by_category.values()
    )
    priority_cost = sum(row.spending_limit for row in limits if row.is_priority)
    assert 4999.8 < priority_cost == pytest.approx(max_squad_cost)
    assert max_squad_cost <= 5000

    ranked = sorted(limits)
    for better, worse in zip(ranked, ranked[1:]):
        assert (
            better.category != worse.category or better.performance >= worse.performance
        )


def test_limits_increase_with_performance_form_and_market_value(spark, matches):
    def make_career_rows(name, *runs_by_year):
        seasons = zip(YEARS, runs_by_year)
        return [
            row
            for year, runs in seasons
            for row in batting(name, 200, runs, years=[year])
        ]

    rows = make_career_rows("Better", 250, 250, 250) + make_career_rows(
        "Dearer", 200, 200, 200
    )
    rows += make_career_rows("Improving", 100, 250, 250) + make_career_rows(
        "Plain", 200, 200, 200
    )
    values_df = make_player_values_df(
        spark, Better=50.0, Dearer=99.0, Improving=50.0, Plain=50.0
    )
    deliveries_df = make_deliveries_df(spark, rows)
    unavailable_df = make_table_df(spark, "unavailable_players", [])
    result = spending.player_spending_limits(
        deliveries_df, matches, values_df, unavailable_df, places=4
    )
    limits = dict(result.select("player", "spending_limit").collect())
    baseline_limit = limits.pop("Plain")
    assert len(limits) == 3
    assert min(limits.values()) > baseline_limit


def test_team_need_increases_category_weight(spark, sample_dir):
    reader = LeagueReader(spark, sample_dir)
    latest_needs_df = compute_team_needs(reader.deliveries, reader.matches).filter(
        "season = 2020"
    )
    team = (
        latest_needs_df.filter("need = 'economical_bowlers'")
        .agg({"team": "min"})
        .first()[0]
    )
    limits_df = spending.player_spending_limits(
        reader.deliveries,
        reader.matches,
        reader.player_values,
        reader.unavailable_players,
        team=team,
    )
    need_weights = dict(limits_df.select("category", "need").distinct().collect())
    assert need_weights.pop("economical_bowlers") == 2
    assert set(need_weights.values()) == {1}


def test_purse_below_total_base_price_raises(spark, empty_dir):
    reader = LeagueReader(spark, empty_dir)
    with pytest.raises(ValueError, match="base price"):
        spending.player_spending_limits(
            reader.deliveries,
            reader.matches,
            reader.player_values,
            reader.unavailable_players,
            purse=100,
        )


def make_over(runs, over=0, inning=1, match_id=2008, **columns):
    """Build an over with one delivery row per value in ``runs``."""
    over_key = {"match_id": match_id, "inning": inning, "over": over}
    return [
        over_key
        | {"ball": ball, "batsman_runs": ball_runs, "total_runs": ball_runs}
        | columns
        for ball, ball_runs in enumerate(runs, 1)
    ]


def make_namesake_data(null_marker=None):
    """Build deliveries and matches for two players named J Twin on different teams.

    Both play in the same weeks, and one team name is misspelt in a single row.
    """
    match_dates = [date(2010, 4, day) for day in (1, 8, 15, 22)]
    matches = [
        {"match_id": match_id, "match_date": day}
        for match_id, day in enumerate(match_dates)
    ]
    otters = {"batting_team": "Otters", "bowling_team": "Pikes", "bowler": "P Quick"}
    pikes = {
        "batting_team": "Pikes",
        "bowling_team": "Otters",
        "bowler": "O Slow",
        "inning": 2,
    }
    deliveries = make_over(
        [6], 1, match_id=3, batsman="M Late", **otters | {"batting_team": "OTTERX"}
    )
    deliveries += make_over(
        [0], 1, match_id=0, batsman="J Twin", dismissal_kind="bowled", **pikes
    )
    for match_id in range(4):
        common_fields = {
            "match_id": match_id,
            "batsman": "J Twin",
            "dismissal_kind": null_marker,
        }
        deliveries += make_over([4], **common_fields, **otters) + make_over(
            [1], **common_fields, **pikes
        )
    return deliveries, matches


def test_retention_disambiguates_players_and_normalises_teams(spark):
    deliveries, matches = make_namesake_data()
    values_df = make_player_values_df(spark, **{"J Twin": 500.0, "O Slow": 30.0})
    candidates_df = find_retention_candidates(
        make_deliveries_df(spark, deliveries),
        make_matches_df(spark, matches),
        values_df,
    )
    expected = [
        ("Otters", 1, "O Slow", 0, 1, 20, 30.0),
        ("Otters", 2, "J Twin (Otters)", 16, 0, 16, None),
        ("Otters", 3, "M Late", 6, 0, 6, None),
        ("Pikes", 1, "J Twin (Pikes)", 4, 0, 4, None),
        ("Pikes", 2, "P Quick", 0, 0, 0, None),
    ]
    assert_rows_equal(candidates_df, expected)


def test_namesakes_get_separate_limits_regardless_of_dismissal_null_marker(spark):
    def collect_limits(null_marker, n_match_copies):
        deliveries, matches = make_namesake_data(null_marker)
        return spending.player_spending_limits(
            make_deliveries_df(spark, deliveries),
            make_matches_df(spark, matches * n_match_copies),
            make_player_values_df(spark, **{"J Twin": 500.0}),
            make_table_df(spark, "unavailable_players", []),
            marks=ShortlistThresholds(min_balls=4),
        ).collect()

    baseline = collect_limits(None, 1)
    expected_players = ["J Twin (Otters)", "J Twin (Pikes)", "O Slow", "P Quick"]
    assert {row.player: row.auction_value for row in baseline} == dict.fromkeys(
        expected_players
    )
    assert_rows_equal(collect_limits("NA", 2), baseline)


def test_duplicated_half_over_is_not_a_maiden(spark):
    rows = make_over([0] * 6, bowler="Tight") + make_over(
        [0] * 5 + [1], 2, bowler="Tight"
    )
    rows += make_over([0] * 3, 1, bowler="Echo") * 2
    result = specialists.pressure_bowlers(make_deliveries_df(spark, rows), min_balls=1)
    assert_rows_equal(
        result, [("Echo", 6, 0, 1.0), ("Tight", 12, 1, 11 / 12)], ordered=True
    )


def test_partnership_breakers_excludes_run_outs(spark):
    rows = []
    partnerships = [
        ("Lucky", 50, "run out"),
        ("Earned", 50, "bowled"),
        ("Earned", 49, "lbw"),
    ]
    for over, (bowler, runs, kind) in enumerate(partnerships):
        scoring_ball, wicket_ball = make_over([runs, 0], over, bowler=bowler)
        rows += [scoring_ball, wicket_ball | {"dismissal_kind": kind}]
    result = specialists.partnership_breakers(
        make_deliveries_df(spark, rows), min_balls=1
    )
    assert_rows_equal(result, [("Earned", 4, 1, 4.0)])


def test_wicketkeepers_require_a_stumping(spark):
    rows = make_over([4, 1], batsman="Keeper") + make_over([6], batsman="Slip")
    dismissals = [("Keeper", "stumped"), ("Keeper", "caught"), ("Slip", "caught")]
    rows += [{"fielder": name, "dismissal_kind": kind} for name, kind in dismissals]
    result = specialists.get_top_wicketkeepers(
        make_deliveries_df(spark, rows), min_balls=1
    )
    assert_rows_equal(result, [("Keeper", 1, 1, 5, 250.0)])


def test_chase_finishers_counts_only_crucial_overs(spark):
    # With a target of 36, the required run rate is 7.2 with five overs left, 12 with three, and 26 with one.
    rows = make_over([35]) + make_over([0], 15, 2, batsman="Early")
    rows += make_over([6, 4], 17, 2, batsman="Cool") + make_over(
        [6], 19, 2, batsman="Too Late"
    )
    result = specialists.chase_finishers(make_deliveries_df(spark, rows), min_balls=1)
    assert_rows_equal(result, [("Cool", 2, 10, 10, 500.0)])

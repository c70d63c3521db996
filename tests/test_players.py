"""Tests for the player tables, using small inputs with hand-computed results."""

from pyspark.sql import functions as F

from creasebook.players import batting, profiles, records
from tests.builders import (
    make_deliveries_df,
    make_full_match_deliveries,
    make_matches_df,
    make_yearly_matches,
)
from tests.comparison import assert_rows_equal
from tests.volumes import get_executed_plan_nodes, count_shuffled_rows, steps_of_writes


def test_duplicate_dismissal_ends_partnership_once(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    columns = "over ball batsman non_striker bowler total_runs dismissal_kind".split()
    rows = [
        (int_min, int_min, "B", "A", "X", 4, "NA"),
        (0, int_max, "A", "B", "Y", 0, "bowled"),
        (0, int_max, "A", "B", "X", 0, "bowled"),
        (1, int_min, "C", "B", "X", None, None),
        (int_max, int_max, "C", None, "X", 6, None),
        (None, 1, "C", "B", "X", 6, "caught"),
    ]
    delivery_rows = [dict(zip(columns, row), match_id=1, inning=1) for row in rows]
    partnerships_df = batting.compute_partnerships(
        make_deliveries_df(spark, delivery_rows)
    ).drop("match_id", "inning")
    assert_rows_equal(
        partnerships_df, [(1, "A", "B", 3, 4, "X"), (2, "B", "C", 2, 6, None)]
    )


def test_partnerships_handle_arbitrary_overs_and_nulls(spark, many_tasks):
    columns = (
        "match_id inning over ball batsman non_striker bowler total_runs dismissal_kind"
    )
    rows = [
        (1, 1, -1, 6, None, None, None, None, "bowled"),
        (1, 1, 0, 6, "B", "A", "X", 1, None),
        (1, 1, 1, 2, "A", "B", "Y", 2, "run out"),
        (1, 1, 1, 2, "A", "B", "X", 4, "NA"),
        (1, 1, 2, 1, None, "C", "X", 8, None),
        (1, 1, 2, 1, None, "C", "X", 8, None),
        (1, 1, 12, 3, "", "C", "X", 16, None),
        (1, 1, 99, 1, "a", "C", "Z", 32, "caught"),
        (1, 1, 3, None, "A", "B", "X", 1, "caught"),
        (1, None, 0, 1, "A", "B", "X", 1, "caught"),
        (None, 1, 0, 1, "A", "B", "X", 1, "caught"),
    ]
    deliveries_df = make_deliveries_df(
        spark, [dict(zip(columns.split(), row)) for row in rows]
    )
    partnerships_df = batting.compute_partnerships(
        deliveries_df, ["bowled", "caught"]
    ).drop("match_id", "inning")
    expected = [
        (1, None, None, 1, 0, None),
        (2, "A", "B", 3, 7, None),
        (3, "", "a", 4, 64, "Z"),
    ]
    assert_rows_equal(partnerships_df, expected)
    assert_rows_equal(batting.compute_partnerships(make_deliveries_df(spark, [])), [])


def test_partnerships_shuffle_deliveries_only_once(spark, many_tasks):
    dismissal_expr = F.expr("if(over % 7 = 3 AND ball = 2, 'bowled', 'NA')")
    with steps_of_writes() as plan_nodes:
        partnerships_df = batting.compute_partnerships(
            make_full_match_deliveries(spark, 50).withColumn(
                "dismissal_kind", dismissal_expr
            )
        )
    assert (
        count_shuffled_rows(plan_nodes + get_executed_plan_nodes(partnerships_df))
        < 1.4 * 12_000
    )
    length_counts_df = partnerships_df.groupBy("partnership_no", "balls").count()
    assert_rows_equal(
        length_counts_df, [(1, 20, 100), (2, 42, 100), (3, 42, 100), (4, 16, 100)]
    )


def test_official_figures_follow_cricket_scoring_rules(spark):
    events = [
        {"batsman_runs": 4},
        {"extras": "wides", "extra_runs": 1},
        {"extras": "noballs", "extra_runs": 1, "batsman_runs": 2},
        {"extras": "byes", "extra_runs": 4},
        {"dismissal_kind": "run out", "player_dismissed": "Partner"},
        {"dismissal_kind": "retired hurt", "player_dismissed": "Bat"},
        {"dismissal_kind": "lbw", "player_dismissed": "Bat"},
    ]
    deliveries_df = make_deliveries_df(
        spark, [event | {"batsman": "Bat", "bowler": "Bowl"} for event in events]
    )
    expected = [
        ("Bat", 6, 6, 1, 0, 0, 0, 100.0, 6.0, None),
        ("Bowl", 0, 0, 0, 5, 8, 1, None, None, 9.6),
        ("Partner", 0, 0, 1, 0, 0, 0, None, 0.0, None),
    ]
    assert_rows_equal(records.compute_official_figures(deliveries_df), expected)


def test_recent_form_uses_latest_seasons_with_deliveries_across_gaps(spark):
    matches_df = make_matches_df(spark, make_yearly_matches(2008, 2012, 2019, 2020))
    rows = [
        {"match_id": year, "batsman": "A", "batsman_runs": year}
        for year in (2008, 2012)
    ]
    deliveries_df = make_deliveries_df(
        spark, [*rows, {"match_id": 2019, "bowler": "B"}]
    )
    form_df = profiles.compute_recent_form(deliveries_df, matches_df).select(
        "player", "seasons_played", "total_runs"
    )
    assert_rows_equal(form_df, [("A", 1, 2012), ("B", 0, 0)])

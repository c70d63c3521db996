"""Deduplication is exact and avoids shuffling unique deliveries."""

import pytest

from creasebook.operators.joins import split_by_key_bitmap
from creasebook.quality.deliveries import deduplicate
from tests.builders import make_df, make_full_match_deliveries
from tests.comparison import assert_rows_equal
from tests.volumes import get_executed_plan_nodes, count_shuffled_rows


@pytest.fixture
def balls(spark):
    unique_df = make_full_match_deliveries(spark, 50)
    first_balls_df = unique_df.filter("inning = 1 AND over = 0 AND ball = 1")
    conflicting_df = first_balls_df.filter("match_id = 1").replace("Dravid", "Gayle")
    return unique_df.union(first_balls_df.filter("match_id = 0")).union(conflicting_df)


@pytest.mark.usefixtures("many_tasks")
def test_unique_deliveries_are_not_shuffled(balls):
    assert count_shuffled_rows(get_executed_plan_nodes(deduplicate(balls))) < 3000


@pytest.mark.parametrize("words", [1, 2**21])
def test_bitmap_false_positives_do_not_affect_result(balls, monkeypatch, words):
    monkeypatch.setattr("creasebook.operators.joins._SIEVE_WORDS", words)
    counts_df = deduplicate(balls).groupBy("copies", "is_conflict").count()
    assert_rows_equal(counts_df, [(1, False, 11_998), (2, False, 1), (1, True, 2)])


def test_bitmap_split_matches_null_keys_and_narrower_key_types(spark):
    df = make_df(spark, [(1,), (1,), (2,), (None,)], "key long")
    matched_df, unmatched_df = split_by_key_bitmap(
        df, make_df(spark, [(1,), (1,), (None,)], "key int"), ["key"]
    )
    assert_rows_equal(matched_df, [(1,), (1,), (None,)])
    assert_rows_equal(unmatched_df, [(2,)])

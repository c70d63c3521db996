"""Test that jobs on stored deliveries do not shuffle or sort unchanged rows."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from creasebook.operators.enrich import match_places, venue_deliveries
from creasebook.plans import merges
from creasebook.sources.warehouse import MATCH_PARTITIONING, PartitionSpec
from creasebook.table_names import DELIVERIES, VENUE_DELIVERIES
from tests.builders import (
    make_deliveries_df,
    make_full_match_deliveries,
    make_matches_df,
    make_table_df,
)
from tests.comparison import assert_rows_equal
from tests.volumes import count_scanned_rows, count_shuffled_rows, steps_of_writes

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def placed_balls(spark):
    base_match = {"match_venue": "Old", "match_date": date(2020, 4, 1)}
    matches_df = make_matches_df(
        spark, [base_match | {"match_id": match_id} for match_id in range(50)]
    )
    return venue_deliveries(
        make_full_match_deliveries(spark, 50), match_places(matches_df)
    )


def test_refresh_shuffles_only_deliveries_of_revised_matches(
    spark, warehouse, placed_balls
):
    warehouse[VENUE_DELIVERIES].write(placed_balls, sections=MATCH_PARTITIONING)
    venue_revision = {"revision_id": 1, "match_id": 7, "match_venue": "New"}
    with steps_of_writes() as plan_nodes:
        revisions_df = make_table_df(spark, "match_revisions", [venue_revision])
        refreshed_df = merges.refresh_venue_table(
            warehouse, make_full_match_deliveries(spark, 50), revisions_df
        )
    assert_rows_equal(
        refreshed_df.groupBy("match_venue").count(), [("Old", 11_760), ("New", 240)]
    )
    assert count_shuffled_rows(plan_nodes) < 1000


def test_refresh_scans_stored_deliveries_once(spark, warehouse, placed_balls):
    warehouse[VENUE_DELIVERIES].write(placed_balls, sections=MATCH_PARTITIONING)
    revisions_df = make_table_df(
        spark, "match_revisions", [{"revision_id": 1, "match_id": 7}]
    )
    with steps_of_writes() as plan_nodes:
        refreshed_df = merges.refresh_venue_table(
            warehouse, make_full_match_deliveries(spark, 50), revisions_df
        )
    assert_rows_equal(
        refreshed_df.groupBy("season").count(), [(2020, 11_760), (None, 240)]
    )
    assert count_scanned_rows(plan_nodes, VENUE_DELIVERIES) == 12_000


def test_appending_venue_deliveries_does_not_sort(
    spark, warehouse, placed_balls, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with steps_of_writes() as plan_nodes:
        warehouse[VENUE_DELIVERIES].append(placed_balls, MATCH_PARTITIONING)
    assert warehouse[VENUE_DELIVERIES].read().count() == 12_000
    assert "Sort" not in {node.nodeName() for node in plan_nodes}
    assert writer_limits[0] > MATCH_PARTITIONING.count
    assert int(spark.conf.get(config_key)) == writer_limits[0]


def test_initial_merge_shuffles_feed_once_and_skips_other_matches(spark, warehouse):
    deliveries_df = make_full_match_deliveries(spark, 60)
    warehouse[DELIVERIES].write(
        deliveries_df.filter("match_id < 50"), sections=MATCH_PARTITIONING
    )
    feed_df = deliveries_df.filter("match_id >= 50").selectExpr(
        "((match_id * 2 + inning) * 20 + over) * 6 + ball AS message_id",
        "false AS is_void",
        "*",
    )
    with steps_of_writes() as plan_nodes:
        merged_df = merges.merge_ball_feed(warehouse, feed_df)
    assert merged_df.count() == merged_df.intersect(deliveries_df).count() == 14_400
    # Allow one shuffle of the 2,400 messages and one of their keys.
    assert count_shuffled_rows(plan_nodes) < 5000


def test_merge_scans_affected_partitions_once_without_collect(spark, warehouse):
    deliveries_df = make_full_match_deliveries(spark, 50)
    deliveries_df = deliveries_df.withColumn(
        "match_id", deliveries_df.match_id * (MATCH_PARTITIONING.width // 8)
    )
    warehouse[DELIVERIES].write(deliveries_df, sections=MATCH_PARTITIONING)
    void_message = {
        "message_id": 1,
        "is_void": True,
        "match_id": 0,
        "inning": 1,
        "over": 0,
        "ball": 1,
    }
    feed_df = make_table_df(spark, "ball_feed", [void_message])
    collect_patch = patch.object(
        type(feed_df), "collect", autospec=True, side_effect=type(feed_df).collect
    )
    with collect_patch as collect_spy, steps_of_writes() as plan_nodes:
        merged_df = merges.merge_ball_feed(warehouse, feed_df)
    assert merged_df.count() == 11_999
    # One scan of the partition's eight matches, plus one of just the match in the feed.
    assert count_scanned_rows(plan_nodes, DELIVERIES) == 9 * 240
    collect_spy.assert_not_called()


@pytest.mark.parametrize(
    "sections", [None, MATCH_PARTITIONING, PartitionSpec("match_id", 5)]
)
def test_merge_result_is_independent_of_partitioning(spark, warehouse, sections):
    def make_row(match_id, runs, **overrides):
        return {
            "match_id": match_id,
            "inning": 1,
            "over": 0,
            "ball": 1,
            "total_runs": runs,
        } | overrides

    existing_rows = [
        make_row(match_id, 0) for match_id in (None, -3000, 1, 3000, 3000, 7000, 7000)
    ]
    existing_rows.append(make_row(3000, 1, over=None))
    warehouse[DELIVERIES].write(
        make_deliveries_df(spark, existing_rows), sections=sections
    )
    correction = make_row(3000, 4, message_id=5, is_void=False)
    batches = [
        [correction, correction, make_row(None, 6, message_id=6, is_void=False)],
        [],
        [
            make_row(3000, 2, message_id=1, is_void=False),
            make_row(-3000, 0, message_id=7, is_void=True),
        ],
    ]
    for batch in batches:
        merged_df = merges.merge_ball_feed(
            warehouse, make_table_df(spark, "ball_feed", batch)
        )
    expected = [(None, 0), (1, 0), (3000, 1), (3000, 4), (7000, 0), (7000, 0)]
    assert_rows_equal(merged_df.select("match_id", "total_runs"), expected)
    assert_rows_equal(
        warehouse[merges.UNIDENTIFIED_MESSAGES].read().select("message_id"), [(6,)]
    )

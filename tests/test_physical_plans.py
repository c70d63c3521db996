"""Physical plan tests: pruned scans, no cross joins, and skewed keys split across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from creasebook.auction import queries as auction
from creasebook.operators import enrich
from creasebook.operators.wickets import with_wickets_down
from creasebook.players import queries as players
from creasebook.reports import queries as reports
from tests.comparison import get_physical_plan


def test_shortlist_uses_column_pruning_one_shuffle_and_top_k(spark, sample_dir):
    plan = get_physical_plan(auction.aggressive_batters(spark, sample_dir))
    assert "ReadSchema: struct<batsman:string,batsman_runs:int>" in plan
    assert plan.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan


def test_all_shortlists_share_two_scans_and_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(auction.auction_targets(spark, sample_dir))
    assert len(re.findall("FileScan.*deliveries.parquet", plan)) == 2
    assert re.search(r"WindowGroupLimit.*10, Partial", plan)


def test_venue_filter_is_pushed_down_to_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(reports.venue_runs_by_year(spark, sample_dir))
    assert "EqualTo(match_venue,Eden Gardens)" in plan


def test_recent_seasons_are_filtered_before_first_aggregate(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(players.recent_form(spark, sample_dir))
    scans = [
        fragment
        for fragment in plan.split("HashAggregate")
        if "deliveries.parquet" in fragment
    ]
    assert len(scans) == 2
    assert all(
        "LeftSemi" in scan and "GreaterThanOrEqual(match_id" in scan for scan in scans
    )


@pytest.mark.usefixtures("many_tasks")
def test_unbounded_tables_are_not_forced_to_broadcast(spark, sample_dir):
    for query in auction.available_auction_targets, reports.scoring_cube:
        assert "Broadcast" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "enriched",
    [
        enrich.with_season,
        enrich.with_venue,
        lambda deliveries_df, matches_df: enrich.venue_deliveries(
            deliveries_df, enrich.match_places(matches_df)
        ),
        lambda deliveries_df, matches_df: with_wickets_down(deliveries_df),
    ],
    ids=["season", "venue", "both", "wickets down"],
)
def test_skewed_match_is_split_across_partitions(spark, configure, enriched):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    deliveries_df = spark.range(0, 100_000, numPartitions=10).selectExpr(
        "if(id % 2 = 0, 7, id % 1000) AS match_id",
        "1 AS inning",
        "int(id % 20 * (id % 2)) AS over",
        "int(id % 7) AS ball",
        "int(id % 6) AS total_runs",
        "if(id % 19 = 0, 'bowled', NULL) AS dismissal_kind",
        "md5(string(id)) AS batsman",
    )
    matches_df = spark.range(1000).selectExpr(
        "id AS match_id",
        "date_from_unix_date(int(id)) AS match_date",
        "string(id) AS match_venue",
    )
    partition_ids = (
        enriched(deliveries_df, matches_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .task
    )
    assert len(partition_ids) == 100_000
    assert partition_ids.value_counts().max() < 15_000

"""Test that streaming jobs fed incrementally produce complete results after a mid-batch failure."""

import os

import pytest
from pyspark.sql import functions as F

from creasebook.plans.sql import LOAD_DELIVERIES_CSV_SQL, VENUE_DELIVERY_TABLE_SQL
from creasebook.schemas import BALL_KEY
from creasebook.sources.league import LeagueReader
from creasebook.sources.warehouse import MATCH_PARTITIONING, Warehouse
from creasebook.streaming import csv_ingest, deliveries, live_feed, sql
from creasebook.table_names import DELIVERIES, VENUE_DELIVERIES
from tests.builders import add_parquet_file, write_csv_files
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.odd_league import START, odd_tables


@pytest.fixture
def arrive_with_a_stop(spark, tmp_path, warehouse, stopped_before):
    """Return a runner that streams a table as three files with a simulated failure.

    The job fails before the second batch is committed to ``final_table`` and is then restarted.
    """

    def run(table_name, job, final_table, batches=None):
        rows = odd_tables()[table_name]
        input_dir = tmp_path / "inbox"
        first_batch, *remaining_batches = batches or [
            rows[start::3] for start in range(3)
        ]

        def process_available_files():
            stream_df = LeagueReader(spark, str(input_dir)).stream(
                table_name, files_per_batch=1
            )
            job(stream_df, Warehouse(spark, warehouse.folder)).awaitTermination()

        add_parquet_file(input_dir, table_name, first_batch)
        process_available_files()
        for batch in remaining_batches:
            add_parquet_file(input_dir, table_name, batch)
        with stopped_before(f"/{final_table}/"):
            process_available_files()
        process_available_files()
        return warehouse[final_table].read()

    return run


def test_scoreboard(arrive_with_a_stop, odd_dir, warehouse):
    scoreboard_df = arrive_with_a_stop(
        "ball_feed", live_feed.keep_scoreboard, live_feed.SCOREBOARD
    )
    assert_matches_sql(scoreboard_df, odd_dir, sql.STREAM_LIVE_SCOREBOARD_SQL)
    message_log = warehouse["scoreboard_messages"]
    assert (
        message_log.read().count()
        == message_log.read().select(*BALL_KEY).distinct().count()
    )
    assert (
        len(message_log.folders())
        == message_log.read().select(MATCH_PARTITIONING.of_row()).distinct().count()
    )


def test_scoring_windows_and_late_messages(arrive_with_a_stop, odd_dir, warehouse):
    job = live_feed.keep_scoring_windows
    output_table = live_feed.SCORING_WINDOWS
    windows_df = arrive_with_a_stop("ball_feed", job, output_table)
    assert_matches_sql(windows_df, odd_dir, sql.STREAM_SCORING_WINDOWS_SQL)
    late_messages_sql = """SELECT DISTINCT * FROM ball_feed
        WHERE bowled_at IS NULL OR sent_at > bowled_at + INTERVAL 10 MINUTES"""
    assert_matches_sql(
        warehouse[live_feed.LATE_MESSAGES].read(), odd_dir, late_messages_sql
    )


def test_bowling_spells(arrive_with_a_stop, odd_dir):
    job = live_feed.keep_bowling_spells
    output_table = live_feed.BOWLING_SPELLS
    spells_df = arrive_with_a_stop("ball_feed", job, output_table)
    assert_matches_sql(spells_df, odd_dir, sql.STREAM_BOWLING_SPELLS_SQL)


def test_shortlists(arrive_with_a_stop, odd_dir):
    shortlists_df = arrive_with_a_stop(
        "deliveries", deliveries.keep_shortlists, deliveries.SHORTLISTS
    )
    assert_matches_sql(shortlists_df, odd_dir, sql.STREAM_SHORTLISTS_SQL)


def test_venue_runs_and_venue_deliveries(spark, arrive_with_a_stop, odd_dir, warehouse):
    def job(stream_df, target_warehouse):
        return deliveries.maintain_venue_runs(
            stream_df, LeagueReader(spark, odd_dir).matches, target_warehouse
        )

    venue_runs_df = arrive_with_a_stop("deliveries", job, deliveries.VENUE_RUNS)
    assert_matches_sql(venue_runs_df, odd_dir, sql.STREAM_VENUE_RUNS_SQL)
    assert_matches_sql(
        warehouse[VENUE_DELIVERIES].read(), odd_dir, VENUE_DELIVERY_TABLE_SQL
    )


def _make_batches_by_file():
    records = odd_tables()["delivery_csv"]
    file_names = sorted({record["file_name"] for record in records}, reverse=True)
    return [
        [r for r in records if r["file_name"] in file_names[start::3]]
        for start in (0, 2, 1)
    ]


def test_ingest_records(arrive_with_a_stop, odd_dir, warehouse):
    job = csv_ingest.ingest_records
    output_table = csv_ingest.LOAD_LOG
    load_log_df = arrive_with_a_stop(
        "delivery_csv", job, output_table, _make_batches_by_file()
    )
    assert_matches_sql(load_log_df, odd_dir, sql.STREAM_CSV_INGEST_SQL)
    assert_matches_sql(warehouse[DELIVERIES].read(), odd_dir, LOAD_DELIVERIES_CSV_SQL)


def test_ingest_folder_loads_csv_files_regardless_of_age(
    tmp_path, odd_dir, warehouse, stopped_before
):
    first_batch, second_batch, third_batch = _make_batches_by_file()
    input_dir = write_csv_files(tmp_path / "inbox", first_batch + second_batch)
    with stopped_before(csv_ingest.LOAD_LOG):
        csv_ingest.ingest_folder(input_dir, warehouse).awaitTermination()
    write_csv_files(tmp_path / "inbox", third_batch)
    os.utime(tmp_path / "inbox" / third_batch[0]["file_name"], (0, 0))
    csv_ingest.ingest_folder(input_dir, warehouse).awaitTermination()

    load_log_df = warehouse[csv_ingest.LOAD_LOG].read()
    normalized_log_df = load_log_df.withColumn(
        "file_name", F.url_decode(F.substring_index("file_name", "/", -1))
    )
    assert_matches_sql(normalized_log_df, odd_dir, sql.STREAM_CSV_INGEST_SQL)
    assert_matches_sql(warehouse[DELIVERIES].read(), odd_dir, LOAD_DELIVERIES_CSV_SQL)


def test_running_scoreboard_deletes_voided_innings(spark, tmp_path, warehouse):
    base_message = {
        "match_id": 1,
        "inning": 1,
        "over": 0,
        "ball": 1,
        "sent_at": START,
        "is_void": False,
    }
    scoreboard_table = warehouse[live_feed.SCOREBOARD]
    input_dir = tmp_path / "inbox"
    add_parquet_file(
        input_dir, "ball_feed", [base_message | {"message_id": 1, "total_runs": 4}]
    )
    feed_df = LeagueReader(spark, str(input_dir)).stream("ball_feed")
    query = live_feed.keep_scoreboard(feed_df, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(scoreboard_table.read(), [(1, 1, 1, 4, 0, 1, 0)])
        for overrides in {"message_id": 3, "is_void": True}, {
            "message_id": 2,
            "total_runs": 6,
        }:
            add_parquet_file(input_dir, "ball_feed", [base_message | overrides])
            # Call twice: the first call may return after a poll that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(scoreboard_table.read(), [])
    finally:
        query.stop()

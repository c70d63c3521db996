"""Streaming jobs that process all data currently available in ``data_dir`` and then stop.

Each job writes its tables and checkpoint to ``output``, by default a new directory under the shared
checkpoint directory. Rerunning with the same ``output`` resumes and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from creasebook.sources.league import LeagueReader
from creasebook.sources.warehouse import Warehouse
from creasebook.streaming import csv_ingest, deliveries, live_feed


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each new ball-by-ball CSV file exactly once and return the load log."""
    warehouse = Warehouse.for_job(spark, "csv-ingest", output)
    records = LeagueReader(spark, data_dir).stream("delivery_csv")
    csv_ingest.ingest_records(records, warehouse).awaitTermination()
    return warehouse[csv_ingest.LOAD_LOG].read()


def stream_venue_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming balls, write them to deliveries_v03 and return runs by venue and year."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "venue-runs", output)
    balls = reader.stream("deliveries")
    deliveries.maintain_venue_runs(balls, reader.matches, warehouse).awaitTermination()
    return warehouse[deliveries.VENUE_RUNS].read()


def stream_shortlists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the strike rate, economy, wicket and all-rounder shortlists from incoming balls."""
    warehouse = Warehouse.for_job(spark, "live-shortlists", output)
    balls = LeagueReader(spark, data_dir).stream("deliveries")
    deliveries.keep_shortlists(balls, warehouse).awaitTermination()
    return warehouse[deliveries.SHORTLISTS].read()


def stream_live_scoreboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the score of every innings from the live feed."""
    warehouse = Warehouse.for_job(spark, "scoreboard", output)
    feed = LeagueReader(spark, data_dir).stream("ball_feed")
    live_feed.keep_scoreboard(feed, warehouse).awaitTermination()
    return warehouse[live_feed.SCOREBOARD].read()


def stream_scoring_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate live scoring per match in 15-minute windows, storing late messages separately."""
    warehouse = Warehouse.for_job(spark, "scoring-windows", output)
    feed = LeagueReader(spark, data_dir).stream("ball_feed")
    live_feed.keep_scoring_windows(feed, warehouse).awaitTermination()
    return warehouse[live_feed.SCORING_WINDOWS].read()


def stream_bowling_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each bowler's spells from the live feed, splitting at gaps of over 15 minutes."""
    warehouse = Warehouse.for_job(spark, "bowling-spells", output)
    feed = LeagueReader(spark, data_dir).stream("ball_feed")
    live_feed.keep_bowling_spells(feed, warehouse).awaitTermination()
    return warehouse[live_feed.BOWLING_SPELLS].read()

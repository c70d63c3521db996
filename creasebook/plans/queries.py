"""End-to-end batch jobs over the tables in ``data_dir``.

Each job writes its tables to ``output``, which defaults to a new directory under the shared
checkpoint directory. Rerunning an interrupted job with the same ``output`` resumes it.
"""

from pyspark.sql import DataFrame, SparkSession

from creasebook.functions.scoring import NA
from creasebook.operators.enrich import match_places, venue_deliveries, with_season
from creasebook.plans import (
    analysis_run,
    career_totals,
    derived_tables,
    loading,
    merges,
)
from creasebook.plans.presentation import run_presentation
from creasebook.players.profiles import get_latest_seasons
from creasebook.reports.venues import summarise_by_season_and_venue
from creasebook.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.league import LeagueReader
from creasebook.sources.scratch import new_scratch_path
from creasebook.sources.warehouse import MATCH_PARTITIONING, Warehouse
from creasebook.table_names import DELIVERIES, MATCHES, VENUE_DELIVERIES
from creasebook.thresholds import ShortlistThresholds


def _get_csv_input(reader: LeagueReader) -> loading.CsvInput:
    return loading.CsvInput(
        reader.path("match_csv"), reader.path("delivery_csv"), "records"
    )


def auction_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on the CSV input and return one summary row per result row."""
    output_dir = output or new_scratch_path(spark, "analysis")
    return analysis_run.run_analysis(
        spark, _get_csv_input(LeagueReader(spark, data_dir)), output_dir
    )


def auction_presentation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Export the bid list and ten chart tables from the CSV input and return one row per cell."""
    reader = LeagueReader(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "presentation")
    return run_presentation(
        spark, _get_csv_input(reader), reader.path("player_values"), output_dir, marks
    )


def load_matches_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the match CSV files into a typed table, rejecting any file with a bad record."""
    warehouse = Warehouse.for_job(spark, "match-load", output)
    records = LeagueReader(spark, data_dir).table("match_csv")
    return loading.load_valid_files(warehouse, MATCHES, records, MATCHES_SCHEMA)


def load_deliveries_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ball-by-ball CSV files into a typed table, rejecting any file with a bad record."""
    warehouse = Warehouse.for_job(spark, "delivery-load", output)
    records = LeagueReader(spark, data_dir).table("delivery_csv")
    return loading.load_valid_files(warehouse, DELIVERIES, records, DELIVERIES_SCHEMA)


def load_deliveries_na_as_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ball-by-ball CSV files with NA as null, quarantining individual bad records."""
    warehouse = Warehouse.for_job(spark, "delivery-load", output)
    records = LeagueReader(spark, data_dir).table("delivery_csv")
    return loading.load_valid_records(
        warehouse, DELIVERIES, records, DELIVERIES_SCHEMA, NA
    )


def season_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deliveries table, then backfill its season column."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "season-backfill", output)
    warehouse[DELIVERIES].write(reader.deliveries, "ignore")
    return derived_tables.backfill_season(warehouse, reader.matches)


def ball_result_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create deliveries_v02, which labels every ball as boundary, dot or other."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "ball-results", output)
    deliveries_with_season = with_season(reader.deliveries, reader.matches)
    return derived_tables.create_labelled_table(warehouse, deliveries_with_season)


def venue_delivery_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create deliveries_v03 by inner joining deliveries_v02 to each match's venue and date."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "venue-deliveries", output)
    deliveries_with_season = with_season(reader.deliveries, reader.matches)
    derived_tables.create_labelled_table(warehouse, deliveries_with_season, "ignore")
    return derived_tables.create_venue_table(warehouse, reader.matches)


def merge_match_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matches table, then upsert the corrected and late-arriving match records."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "match-merge", output)
    warehouse[MATCHES].write(reader.matches, "ignore", sections=MATCH_PARTITIONING)
    return merges.merge_match_revisions(warehouse, reader.table("match_revisions"))


def merge_ball_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deliveries table, then merge the feed's inserts, updates and deletes."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "feed-merge", output)
    warehouse[DELIVERIES].write(
        reader.deliveries, "ignore", sections=MATCH_PARTITIONING
    )
    return merges.merge_ball_feed(warehouse, reader.table("ball_feed"))


def refresh_venue_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deliveries_v03, refresh it from match revisions, and summarise by season and venue."""
    reader = LeagueReader(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "venue-refresh", output)
    initial_df = venue_deliveries(reader.deliveries, match_places(reader.matches))
    warehouse[VENUE_DELIVERIES].write(initial_df, "ignore", sections=MATCH_PARTITIONING)
    revisions = reader.table("match_revisions")
    return summarise_by_season_and_venue(
        merges.refresh_venue_table(warehouse, reader.deliveries, revisions)
    )


def incremental_career_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cumulative career totals for earlier seasons, then incrementally add the latest one."""
    reader = LeagueReader(spark, data_dir)
    table = Warehouse.for_job(spark, "career-totals", output)["career_totals"]
    deliveries = reader.deliveries
    matches = reader.matches
    seasons = get_latest_seasons(deliveries, matches)
    if not table.exists():
        career_totals.update_career_totals(
            table, career_totals.season_figures(deliveries, matches, seasons[1:])
        )
    career_totals.update_career_totals(
        table, career_totals.season_figures(deliveries, matches, seasons[:1])
    )
    return table.read()

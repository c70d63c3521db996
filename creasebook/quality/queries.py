"""Entry points for the data quality checks on the tables in ``data_dir``.

Output tables are written to ``output``, which defaults to a new directory under the checkpoint
directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.players.records import extract_appearances
from creasebook.quality import deliveries, inspection, matches, names, namesakes
from creasebook.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.csv_records import find_bad_records
from creasebook.sources.league import LeagueReader
from creasebook.sources.warehouse import Warehouse


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print five matches and five deliveries, and return ten deliveries with their season."""
    reader = LeagueReader(spark, data_dir)
    inspection.preview(reader.matches).show(truncate=False)
    inspection.preview(reader.deliveries).show(truncate=False)
    return inspection.preview_seasons(reader.deliveries, reader.matches)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and 'NA' values for each column of the matches and deliveries tables."""
    reader = LeagueReader(spark, data_dir)
    matches_profile, deliveries_profile = (
        inspection.profile_table(reader.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("league_matches", "deliveries")
    )
    return matches_profile.union(deliveries_profile)


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed CSV records that would fail a load, with the reason for each."""
    reader = LeagueReader(spark, data_dir)
    bad_matches, bad_deliveries = (
        find_bad_records(reader.table(name), schema).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, schema in (
            ("match_csv", MATCHES_SCHEMA),
            ("delivery_csv", DELIVERIES_SCHEMA),
        )
    )
    return bad_matches.union(bad_deliveries).drop("record_text")


def match_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match ids that drop or duplicate rows when deliveries are joined to matches."""
    reader = LeagueReader(spark, data_dir)
    return matches.audit_match_links(reader.deliveries, reader.matches)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded match result with the innings totals from its deliveries."""
    reader = LeagueReader(spark, data_dir)
    return matches.reconcile_results(reader.deliveries, reader.matches)


def delivery_rule_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split deliveries into clean and quarantine tables, and return the quarantined rows."""
    warehouse = Warehouse.for_job(spark, "rule-checks", output)
    clean_table = warehouse["clean_deliveries"]
    quarantine_table = warehouse["quarantined_deliveries"]
    deliveries.quarantine_invalid_deliveries(
        LeagueReader(spark, data_dir).deliveries, clean_table, quarantine_table
    )
    print(f"Clean and quarantined balls: {warehouse.folder}")
    return quarantine_table.read()


def deduplicate_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return deduplicated deliveries, flagging those with conflicting versions."""
    table = Warehouse.for_job(spark, "deduplication", output)["distinct_deliveries"]
    table.write(deliveries.deduplicate(LeagueReader(spark, data_dir).deliveries))
    print(f"Distinct balls: {table}")
    return table.read()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player, team, venue and city names that differ only in case, spacing or Unicode form."""
    reader = LeagueReader(spark, data_dir)
    return names.find_spelling_variants(reader.deliveries, reader.matches)


def player_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelt player names and map each to a canonical name."""
    return names.player_name_clusters(LeagueReader(spark, data_dir).deliveries)


def namesake_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate players who share a name into separate careers."""
    reader = LeagueReader(spark, data_dir)
    return namesakes.separate_namesakes(
        extract_appearances(reader.deliveries, reader.matches)
    )

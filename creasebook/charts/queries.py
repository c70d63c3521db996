"""Query entry points that build chart datasets from the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from creasebook.auction.shortlists import get_qualified_all_rounders
from creasebook.charts import tables
from creasebook.operators.totals import compute_career_stats, compute_player_stats
from creasebook.sources.csv_export import export_csv, read_export
from creasebook.sources.league import LeagueReader
from creasebook.sources.scratch import new_scratch_path


def _load_all_rounders(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_qualified_all_rounders(LeagueReader(spark, data_dir).deliveries)


def _load_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_player_stats(LeagueReader(spark, data_dir).deliveries)


def strike_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart: batting and bowling strike rates of every qualified all-rounder."""
    return tables.strike_rate_comparison(_load_all_rounders(spark, data_dir))


def average_vs_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter plot: batting average against economy rate of every qualified all-rounder."""
    return tables.average_vs_economy(_load_all_rounders(spark, data_dir))


def value_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble chart: strike rates and auction value of every qualified all-rounder."""
    player_values = LeagueReader(spark, data_dir).player_values
    return tables.value_vs_performance(
        _load_all_rounders(spark, data_dir), player_values
    )


def strike_rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap: the all-rounders' strike rates with a percent rank as colour intensity."""
    return tables.strike_rate_heatmap(_load_all_rounders(spark, data_dir))


def radar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar chart: four ratios of every qualified all-rounder, min-max scaled from 0 to 1."""
    return tables.radar_scores(_load_all_rounders(spark, data_dir))


def boundary_runs_vs_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bar chart: every player's runs from fours and sixes, and wickets taken."""
    return tables.boundary_runs_vs_wickets(_load_player_stats(spark, data_dir))


def role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie chart: the number and share of players in each primary role."""
    return tables.role_distribution(_load_player_stats(spark, data_dir))


def strike_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram: the number of qualified players per batting and bowling strike rate bin."""
    return tables.strike_rate_histogram(_load_player_stats(spark, data_dir))


def season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line chart: each player's batting and bowling ratios by season."""
    reader = LeagueReader(spark, data_dir)
    return tables.season_trend(reader.deliveries, reader.matches)


def chart_data_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the statistics of all shortlisted players as CSV and read them back."""
    reader = LeagueReader(spark, data_dir)
    player_stats = tables.get_shortlisted_player_stats(
        compute_career_stats(reader.deliveries, reader.matches)
    )
    output_dir = output or new_scratch_path(spark, "chart-data")
    export_csv(player_stats, output_dir)
    print(f"Chart data: {output_dir}")
    return read_export(spark, output_dir, player_stats.schema)

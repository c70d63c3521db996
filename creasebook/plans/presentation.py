"""Pipeline that exports the bid list and ten chart tables as CSV for team management.

Each export is written atomically to ``presentation/<name>`` in the output directory and is skipped
if it already exists, so rerunning an interrupted job resumes it.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.auction import bid_lists, categories
from creasebook.charts import tables
from creasebook.concurrency import run_concurrently
from creasebook.operators.totals import compute_career_stats
from creasebook.plans.loading import CsvInput
from creasebook.players.profiles import to_profiles
from creasebook.schemas import PLAYER_VALUES_SCHEMA
from creasebook.sources.csv_export import export_csv, read_export
from creasebook.sources.files import Location
from creasebook.sources.warehouse import Warehouse, load_table
from creasebook.table_names import DELIVERIES, MATCHES
from creasebook.thresholds import ShortlistThresholds

# Key columns for the exports that are not keyed by player alone.
REPORT_KEYS = {
    "auction_targets": ("category", "rank"),
    "role_distribution": ("role",),
    "season_trend": ("player", "season"),
    "strike_rate_heatmap": ("player", "metric"),
    "radar_scores": ("player", "metric"),
    "strike_rate_histogram": ("metric", "bin_start"),
}


def run_presentation(
    spark: SparkSession,
    source: CsvInput | str,
    values_path: str | None,
    output_dir: str,
    thresholds: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Export all reports and return their contents in long format, one row per cell.

    ``source`` is CSV input or the directory of a completed analysis, and ``values_path`` is the
    optional auction values table. Each cell is keyed by ``report``, ``key1``, ``key2`` and
    ``field``, and holds a ``number_value`` or a ``text_value``.
    """
    warehouse = Warehouse(spark, output_dir)
    exports = Warehouse(spark, f"{output_dir}/presentation")
    exports.claim({"source": str(source), "values": values_path, **asdict(thresholds)})
    if isinstance(source, CsvInput):
        matches, deliveries = source.load_into(warehouse)
    else:
        matches, deliveries = (
            Warehouse(spark, source)[t].read() for t in (MATCHES, DELIVERIES)
        )
    empty_values = spark.createDataFrame([], PLAYER_VALUES_SCHEMA)
    player_values = load_table(spark, values_path) if values_path else empty_values

    career_stats_table = warehouse["presented_careers"]
    career_stats_table.write(
        compute_career_stats(deliveries, matches, thresholds.exclude_na), "ignore"
    )
    builders = _get_report_builders(
        career_stats_table.read(), player_values, thresholds
    )
    builders["season_trend"] = lambda: tables.season_trend(
        deliveries, matches, thresholds.exclude_na
    )

    def export_report(name: str) -> DataFrame:
        df = builders[name]()
        export_path = f"{exports.folder}/{name}"
        if not Location(spark, export_path).exists():
            export_csv(df, export_path)
        return _unpivot_to_cells(
            name,
            read_export(spark, export_path, df.schema),
            REPORT_KEYS.get(name, ["player"]),
        )

    return reduce(DataFrame.union, run_concurrently(spark, export_report, builders))


def _get_report_builders(
    stats: DataFrame, player_values: DataFrame, thresholds: ShortlistThresholds
) -> dict[str, Callable[[], DataFrame]]:
    players = stats.filter(F.col("player").isNotNull())
    all_rounder_thresholds = thresholds.min_balls, thresholds.all_rounder_balls_bowled
    all_rounders = players.filter(
        categories.all_rounder(*all_rounder_thresholds).qualifies
    )
    bid_categories = categories.standard_categories(thresholds)
    return {
        "auction_targets": lambda: bid_lists.auction_targets(
            stats, bid_categories, thresholds.list_length
        ),
        "strike_rate_comparison": lambda: tables.strike_rate_comparison(all_rounders),
        "average_vs_economy": lambda: tables.average_vs_economy(all_rounders),
        "player_profiles": lambda: to_profiles(stats),
        "role_distribution": lambda: tables.role_distribution(
            players, *all_rounder_thresholds
        ),
        "value_vs_performance": lambda: tables.value_vs_performance(
            all_rounders, player_values
        ),
        "strike_rate_heatmap": lambda: tables.strike_rate_heatmap(all_rounders),
        "radar_scores": lambda: tables.radar_scores(all_rounders),
        "boundary_runs_vs_wickets": lambda: tables.boundary_runs_vs_wickets(players),
        "strike_rate_histogram": lambda: tables.strike_rate_histogram(
            players, min_balls=thresholds.min_balls
        ),
    }


def _unpivot_to_cells(
    report_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    def make_cell_struct(name: str, is_text: bool) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            (F.lit(None) if is_text else F.col(name))
            .cast("double")
            .alias("number_value"),
            (F.col(name) if is_text else F.lit(None))
            .cast("string")
            .alias("text_value"),
        )

    key1, key2, *_ = [*(F.col(name).cast("string") for name in key_cols), F.lit("")]
    cells = F.array(
        *(
            make_cell_struct(name, dtype == "string")
            for name, dtype in df.drop(*key_cols).dtypes
        )
    )
    return df.select(
        F.lit(report_name).alias("report"),
        key1.alias("key1"),
        key2.alias("key2"),
        F.inline(cells),
    )

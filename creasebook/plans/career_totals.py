"""Incrementally maintained table of each player's cumulative career totals by season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasebook.operators.enrich import filter_to_seasons
from creasebook.operators.totals import BOWLING_TOTALS, aggregate_season_totals
from creasebook.sources.scratch import materialize
from creasebook.sources.warehouse import PartitionSpec, StoredTable

CAREER_TOTALS = ("total_balls_faced", "total_runs", "outs", *BOWLING_TOTALS)

_SEASON_PARTITIONING = PartitionSpec("season", count=256, width=1)


def season_figures(
    deliveries: DataFrame, matches: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Return each player's totals for each of ``seasons``, as input to ``update_career_totals``."""
    totals = aggregate_season_totals(
        filter_to_seasons(deliveries, matches, seasons), matches
    )
    season_totals = totals.select("player", "season", *CAREER_TOTALS)
    return materialize(season_totals.fillna(0), "season-figures")


def update_career_totals(table: StoredTable, season_totals: DataFrame) -> None:
    """Update the career totals from ``season_totals``, which must cover complete seasons.

    The new totals are added to each player's latest prior row, and earlier seasons are unchanged.
    An existing season is replaced, so nothing is double-counted. Any later seasons are recomputed
    from the deltas between their stored totals.
    """
    # Safe to collect: one value per calendar year. The same bound applies to each window partition.
    seasons = [
        row.season for row in season_totals.select("season").distinct().collect()
    ]
    player_window = Window.partitionBy("player").orderBy("season")

    def with_cumulative_totals(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.sum(name).over(player_window) for name in CAREER_TOTALS}
        )

    if not table.exists():
        table.write(
            with_cumulative_totals(season_totals), sections=_SEASON_PARTITIONING
        )
    elif seasons:
        stored = table.read()
        is_affected = F.col("season") >= min(seasons)
        latest_exprs = (
            F.max_by(name, "season").alias(name) for name in ("season", *CAREER_TOTALS)
        )
        baseline = stored.filter(~is_affected).groupBy("player").agg(*latest_exprs)
        delta_exprs = {
            name: F.col(name) - F.lag(name, 1, 0).over(player_window)
            for name in CAREER_TOTALS
        }
        deltas = baseline.unionByName(stored.filter(is_affected)).withColumns(
            delta_exprs
        )
        retained_deltas = deltas.filter(~F.col("season").isin(seasons))
        table.replace_keys(
            stored.filter(is_affected).select("season").distinct(),
            with_cumulative_totals(retained_deltas.unionByName(season_totals)).filter(
                is_affected
            ),
        )

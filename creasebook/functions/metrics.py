"""Batting and bowling metrics: ball-level aggregates and the ratios derived from them.

Scoring is simplified. Every row counts as a ball, every run is charged to the bowler, and every
dismissal is attributed to the striker and the bowler, so figures can differ from official records.
For those, see ``players.records.compute_official_figures``.

Ratios use integer multiplication followed by a single division, so equal rates produce identical
doubles and threshold comparisons are exact. A ratio is null when its denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creasebook.functions.scoring import BALLS_PER_OVER, is_dismissal

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def balls() -> Column:
    """Count balls faced or bowled, including wides and no-balls."""
    return F.count("*")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest ``count_col``, breaking ties by ascending ``value_col``."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def runs_scored() -> Column:
    """Sum runs off the bat; null if all values are null."""
    return F.sum("batsman_runs")


def runs_conceded() -> Column:
    """Sum runs off the bat plus all extras; null if all values are null."""
    return F.sum("total_runs")


def dismissals(exclude_na: bool = True) -> Column:
    """Count balls with a dismissal: a batter's outs or a bowler's wickets."""
    return F.count_if(is_dismissal(exclude_na))


def boundary_runs(boundary_values: Sequence[int] = (4, 6)) -> Column:
    """Sum runs from hits in ``boundary_values``. Unlike ``is_boundary``, this ignores extras."""
    batsman_runs = F.col("batsman_runs")
    return F.sum(F.when(batsman_runs.isin(*boundary_values), batsman_runs).otherwise(0))


def seasons_played() -> Column:
    """Count distinct non-null seasons."""
    return F.count_distinct("season")


def batting_strike_rate(runs: ColumnOrName, balls_faced: ColumnOrName) -> Column:
    """Return runs per 100 balls; higher is better."""
    return F.try_divide(_to_column(runs) * 100, balls_faced)


def batting_average(runs: ColumnOrName, outs: ColumnOrName) -> Column:
    """Return runs per dismissal; higher is better."""
    return F.try_divide(runs, outs)


def economy_rate(runs: ColumnOrName, balls_bowled: ColumnOrName) -> Column:
    """Return runs conceded per over; lower is better."""
    return F.try_divide(_to_column(runs) * BALLS_PER_OVER, balls_bowled)


def bowling_strike_rate(balls_bowled: ColumnOrName, wickets: ColumnOrName) -> Column:
    """Return balls per wicket; lower is better."""
    return F.try_divide(balls_bowled, wickets)

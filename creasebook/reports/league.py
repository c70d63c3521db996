"""League-wide aggregates over matches and deliveries.

``labelled`` is a deliveries DataFrame with a ``ball_result`` column: either the stored
``deliveries_v02`` table or the output of ``operators.enrich.with_ball_result``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import is_dismissal
from creasebook.operators.ranking import desc_nulls_first, asc_nulls_last


def build_leaderboard(
    df: DataFrame, group_col: str, total_col: str, agg_expr: Column
) -> DataFrame:
    """Aggregate by ``group_col`` and sort by ``total_col`` descending, then by ``group_col``."""
    totals = df.groupBy(group_col).agg(agg_expr.alias(total_col))
    return totals.orderBy(desc_nulls_first(total_col), asc_nulls_last(group_col))


def _count_balls_with_result(result: str) -> Column:
    return F.count_if(F.col("ball_result") == result)


def host_city_count(matches: DataFrame) -> DataFrame:
    """Count distinct host cities; spelling variants are counted separately."""
    return matches.agg(F.count_distinct("match_city").alias("city_count"))


def boundary_dot_totals(labelled: DataFrame) -> DataFrame:
    """Return a single row with the total boundary and dot ball counts."""
    return labelled.agg(
        _count_balls_with_result("boundary").alias("total_boundaries"),
        _count_balls_with_result("dot").alias("total_dot_balls"),
    )


def boundaries_by_team(labelled: DataFrame) -> DataFrame:
    """Rank batting teams by boundaries scored, including teams with a count of 0."""
    return build_leaderboard(
        labelled,
        "batting_team",
        "total_boundaries",
        _count_balls_with_result("boundary"),
    )


def dot_balls_by_team(labelled: DataFrame) -> DataFrame:
    """Rank bowling teams by dot balls bowled, including teams with a count of 0."""
    return build_leaderboard(
        labelled, "bowling_team", "total_dot_balls", _count_balls_with_result("dot")
    )


def dismissals_by_kind(deliveries: DataFrame) -> DataFrame:
    """Count dismissals by kind, excluding null and 'NA' values."""
    dismissals = deliveries.filter(is_dismissal())
    return dismissals.groupBy("dismissal_kind").agg(
        F.count("*").alias("total_dismissals")
    )


def top_extras_bowlers(deliveries: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` bowlers by extras conceded; those with only null extras sort first."""
    return build_leaderboard(
        deliveries, "bowler", "total_extra_runs", F.sum("extra_runs")
    ).limit(n)

"""Compute the state of each run chase at the start of every over."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.functions.scoring import LAST_OVER, all_not_null, is_dismissal


def overs_left() -> Column:
    """Return the number of overs remaining, including the current ``over``, clipped to 1-20."""
    return F.greatest(LAST_OVER + 1 - F.greatest("over", F.lit(0)), F.lit(1))


def build_chase_situations(deliveries: DataFrame) -> DataFrame:
    """Return ``runs_needed`` and ``wickets_down`` before each ``over``, with ``chase_won``.

    A chase is the second innings of a match that has both innings. Deliveries are pre-aggregated by
    over, so each match's window partition holds only about twenty rows.
    """
    is_chase = F.col("inning") == 2
    runs = F.coalesce("total_runs", F.lit(0))
    over_totals = (
        deliveries.filter(
            F.col("inning").isin(1, 2) & all_not_null(["match_id", "over"])
        )
        .groupBy("match_id", "over")
        .agg(
            F.sum(F.when(~is_chase, runs)).alias("set"),
            F.sum(F.when(is_chase, runs)).alias("made"),
            F.count_if(is_chase & is_dismissal()).alias("lost"),
        )
    )
    match_window = Window.partitionBy("match_id")
    preceding_window = match_window.orderBy("over").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_innings_runs = F.sum("set").over(match_window)

    def sum_preceding_overs(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    state_columns = {
        "runs_needed": first_innings_runs + 1 - sum_preceding_overs("made"),
        "wickets_down": sum_preceding_overs("lost"),
        "chase_won": F.sum("made").over(match_window) > first_innings_runs,
    }
    chase_overs = over_totals.withColumns(state_columns).filter(
        all_not_null(["made", "runs_needed"])
    )
    return chase_overs.select("match_id", "over", *state_columns)

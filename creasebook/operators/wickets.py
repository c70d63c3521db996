"""Running wicket count before each delivery, without sorting a whole innings in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import all_not_null, is_dismissal
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import with_running_sums
from creasebook.schemas import BALL_KEY, INNINGS_KEY

# A quarter of a Twenty20 innings. The size only affects performance: larger buckets mean fewer rows
# in the running sum, but more dismissals to scan per delivery and fewer partition keys per match.
_OVERS_PER_BUCKET = 5


def with_wickets_down(deliveries: DataFrame) -> DataFrame:
    """Add ``wickets_down``: the count of distinct earlier balls in the innings with a dismissal.

    Wickets are accumulated over buckets of a few overs, and each delivery includes only the earlier
    wickets from its own bucket. Rows with a null in the ball key get 0.
    """
    bucket_key = (*INNINGS_KEY, "_stretch")
    bucket_wickets = F.col("_falls")
    bucketed = deliveries.withColumn(
        "_stretch", F.floor(F.col("over") / _OVERS_PER_BUCKET)
    )
    buckets = (
        bucketed.filter(all_not_null(BALL_KEY))
        .select(
            *bucket_key, F.when(is_dismissal(), F.struct("over", "ball")).alias("_fall")
        )
        .distinct()
        .groupBy(*bucket_key)
        .agg(F.collect_list("_fall").alias("_falls"))
    )
    running_totals = with_running_sums(
        buckets, INNINGS_KEY, ["_stretch"], {"_so_far": F.size(bucket_wickets)}
    )
    remaining_in_bucket = F.size(F.filter(bucket_wickets, _is_at_or_after_current_ball))
    wickets_down = F.when(
        all_not_null(BALL_KEY), F.col("_so_far") - remaining_in_bucket
    ).otherwise(0)
    # A shuffle hash join avoids sorting deliveries and hashes one row per bucket, even under skew.
    joined = join_lookup(bucketed, running_totals.hint("shuffle_hash"), bucket_key)
    return joined.select(*deliveries.columns, wickets_down.alias("wickets_down"))


def _is_at_or_after_current_ball(fall: Column) -> Column:
    """Return whether the wicket at position ``fall`` is on or after the current row's ball."""
    over, ball = F.col("over"), F.col("ball")
    return F.when(fall["over"] == over, fall["ball"] >= ball).otherwise(
        fall["over"] > over
    )

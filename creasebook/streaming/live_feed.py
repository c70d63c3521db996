"""Streaming tables built from the scoring feed: handles duplicate, late, corrected and voided balls.

A correction may arrive days after its ball, so a watermark could never evict state safely. State is
stored in a table of the latest message per ball instead of in executor memory. Each micro-batch
updates that table and re-aggregates only the affected matches, which also removes stale results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null, is_boundary, is_dot
from creasebook.plans.change_log import ChangeLog
from creasebook.schemas import BALL_KEY, INNINGS_KEY
from creasebook.sources.scratch import cached
from creasebook.sources.warehouse import MATCH_PARTITIONING, MicroBatch, Warehouse
from creasebook.streaming.runner import start

SCOREBOARD = "scoreboard"
SCORING_WINDOWS = "scoring_windows"
LATE_MESSAGES = "late_messages"
BOWLING_SPELLS = "bowling_spells"

_MICROS_PER_MINUTE = 60_000_000


def keep_scoreboard(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the score of every innings in ``scoreboard``."""

    def write_batch(messages: DataFrame, _: MicroBatch) -> None:
        _refresh_summary_table(warehouse, SCOREBOARD, messages, innings_scores)

    return start(feed, warehouse, SCOREBOARD, write_batch, interval)


def keep_scoring_windows(
    feed: DataFrame,
    warehouse: Warehouse,
    window_minutes: int = 15,
    allowed_delay_minutes: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``scoring_windows`` and routes late data to ``late_messages``.

    Lateness is computed from each message's ``sent_at`` and ``bowled_at``. Unlike a watermark, this
    does not depend on arrival order or micro-batch boundaries.
    """
    delay_micros = F.unix_micros("sent_at") - F.unix_micros("bowled_at")
    is_on_time = F.coalesce(
        delay_micros <= allowed_delay_minutes * _MICROS_PER_MINUTE, F.lit(False)
    )

    def aggregate(balls: DataFrame) -> DataFrame:
        return scoring_windows(balls, window_minutes)

    def write_batch(messages: DataFrame, _: MicroBatch) -> None:
        late_df = messages.filter(~is_on_time).distinct()
        warehouse[LATE_MESSAGES].upsert(
            late_df, ["match_id", "message_id"], MATCH_PARTITIONING
        )
        _refresh_summary_table(
            warehouse, SCORING_WINDOWS, messages.filter(is_on_time), aggregate
        )

    return start(feed, warehouse, SCORING_WINDOWS, write_batch, interval)


def keep_bowling_spells(
    feed: DataFrame,
    warehouse: Warehouse,
    pause_minutes: int = 15,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``bowling_spells``. A late ball can merge spells and a voided ball can split one."""

    def aggregate(balls: DataFrame) -> DataFrame:
        return bowling_spells(balls, pause_minutes)

    def write_batch(messages: DataFrame, _: MicroBatch) -> None:
        _refresh_summary_table(warehouse, BOWLING_SPELLS, messages, aggregate)

    return start(feed, warehouse, BOWLING_SPELLS, write_batch, interval)


def _refresh_summary_table(
    warehouse: Warehouse,
    table_name: str,
    messages: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    change_log = ChangeLog(
        warehouse[f"{table_name}_messages"], BALL_KEY, ["message_id"]
    )
    value_cols = (
        "message_id",
        "is_void",
        "bowled_at",
        "bowler",
        "total_runs",
        "dismissal_kind",
    )
    change_log.record(messages.select(*BALL_KEY, *value_cols))
    with cached(
        change_log.identified(messages).select("match_id").distinct()
    ) as match_ids:
        active_balls = change_log.current(match_ids).filter(~F.col("is_void"))
        warehouse[table_name].replace_keys(
            match_ids, aggregate(active_balls), MATCH_PARTITIONING
        )


def innings_scores(balls: DataFrame) -> DataFrame:
    """Aggregate balls, runs, wickets, boundaries and dot balls per innings."""
    return balls.groupBy(*INNINGS_KEY).agg(
        metrics.balls().alias("balls"),
        metrics.sum_or_zero("total_runs").alias("runs"),
        metrics.dismissals().alias("wickets"),
        F.count_if(is_boundary()).alias("boundaries"),
        F.count_if(is_dot()).alias("dot_balls"),
    )


def _window_start(minutes: int) -> Column:
    return F.window("bowled_at", f"{minutes} minutes").start


def scoring_windows(balls: DataFrame, minutes: int) -> DataFrame:
    """Aggregate scoring per match in tumbling windows of ``bowled_at``, aligned to the UTC hour."""
    return balls.groupBy("match_id", _window_start(minutes).alias("window_start")).agg(
        metrics.balls().alias("balls"),
        metrics.sum_or_zero("total_runs").alias("runs"),
        F.count_if(is_boundary()).alias("boundaries"),
        metrics.dismissals().alias("wickets"),
    )


def bowling_spells(balls: DataFrame, pause_minutes: int) -> DataFrame:
    """Sessionize each bowler's balls in a match into spells, split at gaps over ``pause_minutes``.

    A time bucket of ``pause_minutes`` cannot contain such a gap, so balls are pre-aggregated per
    bucket and only the few buckets of each match need sorting.
    """
    bowler_key = ("match_id", "bowler")
    buckets = (
        balls.filter(all_not_null(["bowler", "bowled_at"]))
        .groupBy(*bowler_key, _window_start(pause_minutes))
        .agg(
            F.min("bowled_at").alias("first"),
            F.max("bowled_at").alias("last"),
            metrics.balls().alias("balls"),
            metrics.sum_or_zero("total_runs").alias("runs_conceded"),
            metrics.dismissals().alias("wickets"),
        )
    )
    bowler_window = Window.partitionBy(*bowler_key).orderBy("first")
    gap_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(bowler_window)
    )
    return (
        buckets.withColumn("resumes", gap_micros > pause_minutes * _MICROS_PER_MINUTE)
        .withColumn("spell", F.count_if("resumes").over(bowler_window))
        .groupBy(*bowler_key, "spell")
        .agg(
            F.min("first").alias("spell_start"),
            F.max("last").alias("spell_end"),
            *(
                F.sum(name).alias(name)
                for name in ("balls", "runs_conceded", "wickets")
            ),
        )
        .drop("spell")
    )

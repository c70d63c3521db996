"""Maintain live tables from a stream of deliveries. There is no watermark, so late rows always count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creasebook.auction import categories
from creasebook.auction.bid_lists import SHORTLIST_COLUMNS
from creasebook.functions.scoring import is_dismissal
from creasebook.operators.enrich import match_places, venue_deliveries
from creasebook.operators.totals import (
    join_batting_and_bowling,
    with_batting_ratios,
    with_bowling_ratios,
)
from creasebook.reports.venues import SCORING_TOTALS, aggregate_scoring_by_match
from creasebook.sources.scratch import cached
from creasebook.sources.warehouse import (
    MATCH_PARTITIONING,
    MicroBatch,
    PartitionSpec,
    Warehouse,
)
from creasebook.streaming.runner import start
from creasebook.table_names import VENUE_DELIVERIES
from creasebook.thresholds import SHORTLIST_LENGTH

PLAYER_TOTALS = "live_player_totals"
SHORTLISTS = "live_shortlists"
VENUE_RUNS = "venue_runs"

_PLAYER_PARTITIONING = PartitionSpec("player", count=16)
_YEAR_PARTITIONING = PartitionSpec("year", count=64, width=1)


def keep_shortlists(
    deliveries: DataFrame,
    warehouse: Warehouse,
    n: int = SHORTLIST_LENGTH,
    exclude_na: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_player_totals`` and the four shortlists that do not need the matches table.

    The totals are a stateful aggregation with three counters per player and role (batting or
    bowling). Each micro-batch upserts the changed totals and recomputes the shortlists from the
    stored totals, without rescanning deliveries.
    """
    shortlist_categories = [
        categories.aggressive_batter_category(),
        categories.economical_bowler_category(),
        categories.wicket_taker_category(),
        categories.all_rounder(),
    ]

    def build_role(is_batting: bool, player_column: str, runs_column: str) -> Column:
        return F.struct(
            F.lit(is_batting).alias("is_batting"),
            F.col(player_column).alias("player"),
            F.col(runs_column).alias("runs"),
        )

    roles = F.array(
        build_role(True, "batsman", "batsman_runs"),
        build_role(False, "bowler", "total_runs"),
    )
    running_totals = (
        deliveries.select(
            F.inline(roles), is_dismissal(exclude_na).alias("is_dismissal")
        )
        .groupBy("player", "is_batting")
        .agg(
            F.count("*").alias("balls"),
            F.sum("runs").alias("runs"),
            F.count_if("is_dismissal").alias("dismissals"),
        )
    )

    def process_batch(totals: DataFrame, _: MicroBatch) -> None:
        with cached(totals) as updated_totals:
            warehouse[PLAYER_TOTALS].upsert(
                updated_totals, ["player", "is_batting"], _PLAYER_PARTITIONING
            )
        top_players = categories.top_n_per_category(
            _derive_player_stats(warehouse[PLAYER_TOTALS].read()),
            shortlist_categories,
            n,
        )
        warehouse[SHORTLISTS].write(top_players.select(*SHORTLIST_COLUMNS), "overwrite")

    return start(
        running_totals,
        warehouse,
        SHORTLISTS,
        process_batch,
        interval,
        output_mode="update",
    )


def _derive_player_stats(totals: DataFrame) -> DataFrame:
    def select_role_totals(is_batting: bool, *column_names: str) -> DataFrame:
        role_totals = totals.filter(F.col("is_batting") == is_batting)
        return role_totals.select("player", "balls", "runs", "dismissals").toDF(
            "player", *column_names
        )

    batting = select_role_totals(True, "total_balls_faced", "total_runs", "outs")
    bowling = select_role_totals(
        False, "total_balls_bowled", "total_runs_conceded", "total_wickets"
    )
    return join_batting_and_bowling(
        with_batting_ratios(batting), with_bowling_ratios(bowling)
    )


def maintain_venue_runs(
    deliveries: DataFrame,
    matches: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deliveries to ``deliveries_v03`` and aggregate them by venue and year in ``venue_runs``.

    ``matches`` is a static table. Both outputs record their last committed batch, so a replay after
    a failure between the two writes skips the committed write and completes the other.
    """
    venue_key = ("match_venue", "year")
    sum_exprs = [F.sum(name).alias(name) for name in SCORING_TOTALS]
    venue_runs = warehouse[VENUE_RUNS]
    match_venues = match_places(matches)

    def process_batch(batch_deliveries: DataFrame, batch: MicroBatch) -> None:
        warehouse[VENUE_DELIVERIES].append(
            venue_deliveries(batch_deliveries, match_venues), MATCH_PARTITIONING, batch
        )
        with cached(
            aggregate_scoring_by_match(batch_deliveries, matches)
            .groupBy(*venue_key)
            .agg(*sum_exprs)
        ) as deltas:
            updated_keys = deltas.select(*venue_key)
            partial_totals = (
                deltas.unionByName(venue_runs.rows_for(updated_keys))
                if venue_runs.exists()
                else deltas
            )
            venue_runs.replace_keys(
                updated_keys,
                partial_totals.groupBy(*venue_key).agg(*sum_exprs),
                _YEAR_PARTITIONING,
                batch,
            )

    return start(deliveries, warehouse, VENUE_RUNS, process_batch, interval)

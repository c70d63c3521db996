"""Batting analytics: form, consistency, style, partnerships and venue-adjusted runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null, is_dismissal
from creasebook.operators.enrich import filter_to_dated_matches, with_match_columns
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import with_running_sums, with_rolling_sums
from creasebook.operators.totals import aggregate_batting_innings
from creasebook.operators.wickets import with_wickets_down
from creasebook.schemas import BALL_KEY, INNINGS_KEY
from creasebook.sources.scratch import materialize
from creasebook.thresholds import MIN_BALLS

STYLE_SHARES = ("dot_share", "four_share", "six_share", "out_share")


def compute_rolling_form(
    deliveries: DataFrame, matches: DataFrame, last_innings: int = 10
) -> DataFrame:
    """Compute cumulative career runs and rolling form after each innings with a known date.

    Both the innings numbering and the rolling window distribute a long career across many tasks.
    """
    numbered_innings = with_running_sums(
        filter_to_dated_matches(aggregate_batting_innings(deliveries), matches),
        ["batsman"],
        ["match_date", *INNINGS_KEY],
        {"innings_no": F.lit(1), "career_runs": F.col("runs")},
    )
    form_columns = {"form_runs": F.col("runs"), "form_balls": F.col("balls")}
    return with_rolling_sums(
        numbered_innings, ["batsman"], "innings_no", last_innings, form_columns
    ).select(
        "batsman",
        *INNINGS_KEY,
        "match_date",
        "innings_no",
        "runs",
        "career_runs",
        "form_runs",
        metrics.batting_strike_rate("form_runs", "form_balls").alias(
            "form_strike_rate"
        ),
    )


def compute_consistency(deliveries: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Summarise the distribution of innings scores for batters with at least ``min_balls`` balls.

    The median is exact. Spark computes it from a count per distinct score, built in each task and
    then merged, so it holds a few hundred counters per batter however many innings there are.
    """
    return (
        aggregate_batting_innings(deliveries)
        .groupBy("batsman")
        .agg(
            F.sum("balls").alias("balls"),
            F.count("*").alias("innings"),
            F.avg("runs").alias("mean_runs"),
            F.median("runs").alias("median_runs"),
            F.stddev_samp("runs").alias("stddev_runs"),
            F.max("runs").alias("highest_runs"),
            F.count_if(F.col("runs") >= 50).alias("fifties"),
        )
        .filter(F.col("balls") >= min_balls)
        .drop("balls")
    )


def styles(deliveries: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Compute ``STYLE_SHARES`` and a feature vector for batters with at least ``min_balls`` balls.

    The vector, ``point``, holds the z-score of each outcome share across these batters, so all four
    features have equal weight in a distance. A share with zero variance gets a z-score of 0.
    """
    batsman_runs = F.col("batsman_runs")
    outcomes = zip(
        STYLE_SHARES,
        (batsman_runs == 0, batsman_runs == 4, batsman_runs == 6, is_dismissal()),
    )
    shares = materialize(
        deliveries.filter(F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(
            metrics.balls().alias("balls"),
            *(
                (F.count_if(outcome) / metrics.balls()).alias(name)
                for name, outcome in outcomes
            ),
        )
        .filter(F.col("balls") >= min_balls)
        .drop("balls"),
        "styles",
    )
    share_stats = shares.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in STYLE_SHARES)
    )
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_SHARES, share_stats.first())
    ]
    return shares.withColumn("point", F.array(*z_scores))


def compute_partnerships(
    deliveries: DataFrame, credited_kinds: Sequence[str] | None = None
) -> DataFrame:
    """Split each innings into partnerships at its dismissals, with the bowler who broke each.

    A dismissal belongs to the partnership that it ends. Balls with a null in ``BALL_KEY`` are
    dropped. If ``credited_kinds`` is given, ``broken_by`` is null for any other dismissal kind.
    """
    is_credited = (
        is_dismissal()
        if credited_kinds is None
        else F.col("dismissal_kind").isin(*credited_kinds)
    )
    # Unlike striker and bowler, these columns rarely change within a partnership, so they
    # compress well.
    balls = deliveries.filter(all_not_null(BALL_KEY)).select(
        *BALL_KEY,
        "total_runs",
        "dismissal_kind",
        F.least("batsman", "non_striker").alias("batter_a"),
        F.greatest("batsman", "non_striker").alias("batter_b"),
        F.when(is_credited, F.col("bowler")).alias("broken_by"),
    )
    return (
        with_wickets_down(balls)
        .groupBy(*INNINGS_KEY, (F.col("wickets_down") + 1).alias("partnership_no"))
        .agg(
            F.min("batter_a").alias("batter_a"),
            F.max("batter_b").alias("batter_b"),
            metrics.balls().alias("balls"),
            metrics.sum_or_zero("total_runs").alias("runs"),
            F.min("broken_by").alias("broken_by"),
        )
    )


def compute_venue_adjusted_runs(
    deliveries: DataFrame, matches: DataFrame, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Compare each batter's runs with par, the average runs per ball for the same venue and year.

    Only batters with at least ``min_balls`` balls are included. A ``run_index`` above 1 is better
    than par, regardless of whether the batter's venues are high- or low-scoring.
    """
    venue_year_key = ["match_venue", "year"]
    sum_exprs = [F.sum("balls").alias("balls"), F.sum("runs").alias("runs")]
    match_totals = (
        deliveries.filter(F.col("batsman_runs").isNotNull())
        .groupBy("batsman", "match_id")
        .agg(metrics.balls().alias("balls"), metrics.runs_scored().alias("runs"))
    )
    enriched_totals = with_match_columns(match_totals, matches, *venue_year_key).filter(
        all_not_null(venue_year_key)
    )
    venue_totals = materialize(
        enriched_totals.groupBy("batsman", *venue_year_key).agg(*sum_exprs),
        "venue-visits",
    )
    par_rates = venue_totals.groupBy(*venue_year_key).agg(
        (F.sum("runs") / F.sum("balls")).alias("par")
    )
    return (
        join_lookup(
            venue_totals.filter(F.col("batsman").isNotNull()), par_rates, venue_year_key
        )
        .groupBy("batsman")
        .agg(*sum_exprs, F.sum(F.col("balls") * F.col("par")).alias("par_runs"))
        .filter(F.col("balls") >= min_balls)
        .withColumn("run_index", F.try_divide("runs", "par_runs"))
    )

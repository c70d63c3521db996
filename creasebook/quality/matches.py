"""Consistency checks between the matches and deliveries tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.functions.metrics import sum_or_zero
from creasebook.operators.joins import join_lookup


def audit_match_links(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match ids that drop or duplicate rows in a join, with their most severe ``issue``."""
    match_versions = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("match_rows"))
        .select("match_id", "match_rows", F.lit(1).alias("match_versions"))
    )
    delivery_match_ids = deliveries.select("match_id", F.lit(1).alias("delivery_rows"))
    count_cols = ("match_rows", "match_versions", "delivery_rows")
    issue = (
        F.when(F.col("match_id").isNull(), "null_id")
        .when(F.col("match_rows") == 0, "orphan_deliveries")
        .when(F.col("match_versions") > 1, "conflicting_match")
        .when(F.col("match_rows") > 1, "repeated_match")
        .when(F.col("delivery_rows") == 0, "no_deliveries")
    )
    return (
        match_versions.unionByName(delivery_match_ids, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .select("match_id", issue.alias("issue"), *count_cols)
        .filter(F.col("issue").isNotNull())
    )


def reconcile_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile each recorded match result with the innings totals from its deliveries.

    ``status`` is 'agrees', 'differs' or 'incomplete'. Abandoned matches and those decided by the
    Duckworth-Lewis method cannot be checked and are excluded.
    """

    def sum_inning_runs(inning: int) -> Column:
        return F.sum(F.when(F.col("inning") == inning, F.col("total_runs")))

    innings_totals = (
        deliveries.filter(F.col("match_id").isNotNull() & F.col("inning").isin(1, 2))
        .groupBy("match_id")
        .agg(
            sum_inning_runs(1).alias("first_runs"),
            sum_inning_runs(2).alias("second_runs"),
        )
    )
    result = F.col("result")
    run_diff = F.col("first_runs") - F.col("second_runs")
    eligible_matches = matches.filter(
        (F.col("dl_applied") == 0) & result.isin("runs", "wickets", "tie")
    )
    is_consistent = (
        F.when(result == "runs", (run_diff > 0) & (run_diff == F.col("win_by_runs")))
        .when(result == "wickets", run_diff < 0)
        .otherwise(run_diff == 0)
    )
    status = (
        F.when(run_diff.isNull(), "incomplete")
        .when(is_consistent, "agrees")
        .otherwise("differs")
    )
    recorded_results = eligible_matches.select("match_id", "result", "win_by_runs")
    return join_lookup(recorded_results, innings_totals, ["match_id"]).withColumn(
        "status", status
    )

"""Spelling variant detection and fuzzy name matching.

Entities have no ids, so spelling variants split one entity's statistics across several keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.metrics import most_frequent
from creasebook.functions.text import normalise_name_without_spaces, normalise_name
from creasebook.operators.components import with_connected_component
from creasebook.operators.joins import join_lookup, split_by_key_bitmap
from creasebook.sources.scratch import materialize


def find_spelling_variants(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Find player, team, venue and city names that differ only in case, spacing or Unicode form.

    ``preferred`` is the most frequent spelling in each group.
    """
    entity_sources = {
        "player": (deliveries, ("batsman", "bowler")),
        "team": (deliveries, ("batting_team", "bowling_team")),
        "venue": (matches, ("match_venue",)),
        "city": (matches, ("match_city",)),
    }
    name_dfs = [
        df.select(F.lit(entity).alias("entity"), F.col(column).alias("spelling"))
        for entity, (df, columns) in entity_sources.items()
        for column in columns
    ]
    spelling_counts = materialize(
        reduce(DataFrame.union, name_dfs)
        .filter(F.col("spelling").isNotNull())
        .groupBy("entity", "spelling")
        .agg(F.count("*").alias("uses"))
        .withColumn("folded", normalise_name(F.col("spelling"))),
        "spellings",
    )
    variant_groups = (
        spelling_counts.groupBy("entity", "folded")
        .agg(
            most_frequent("spelling", "uses").alias("preferred"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("variants") > 1)
    )
    variants = join_lookup(
        spelling_counts, variant_groups, ["entity", "folded"], "inner"
    )
    return variants.select("entity", "spelling", "uses", "preferred")


def player_name_clusters(deliveries: DataFrame) -> DataFrame:
    """Map each player ``name`` to ``canonical``, the most frequent spelling in its cluster.

    Two names match if their normalised forms are equal, or if they share a team and are at edit
    distance 1. Matching is transitive, so clusters are connected components.
    """
    batter_teams = deliveries.select("batsman", "batting_team")
    return _cluster_names(
        batter_teams.union(deliveries.select("bowler", "bowling_team"))
    )


def team_name_clusters(deliveries: DataFrame) -> DataFrame:
    """Cluster team names like ``player_name_clusters``; fuzzy matches require a shared opponent."""
    team_pairs = deliveries.select("batting_team", "bowling_team")
    return _cluster_names(
        team_pairs.union(team_pairs.select("bowling_team", "batting_team"))
    )


def _cluster_names(name_team_pairs: DataFrame) -> DataFrame:
    """Cluster names from a two-column input: a name, and the team used as its blocking key."""
    name_team_counts = materialize(
        name_team_pairs.toDF("name", "team")
        .filter(F.col("name").isNotNull())
        .groupBy("name", "team")
        .agg(F.count("*").alias("uses"))
        .withColumn("folded", normalise_name_without_spaces(F.col("name"))),
        "rosters",
    )
    name_counts = name_team_counts.groupBy("name", "folded").agg(
        F.sum("uses").alias("uses")
    )
    clustered = with_connected_component(
        name_counts, "folded", _build_typo_edges(name_team_counts), "cluster"
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        most_frequent("name", "uses").alias("canonical"),
        F.count("*").alias("cluster_size"),
    )
    resolved_names = join_lookup(clustered, cluster_stats, ["cluster"])
    return resolved_names.select("name", "uses", "canonical", "cluster_size")


def _build_typo_edges(name_team_counts: DataFrame) -> DataFrame:
    """Build edges that connect normalised names at edit distance 1 within a team.

    Each name is split at every position into a ``head`` and a ``tail``, with and without deleting
    the character there. Names that share a split differ only at that position, so they all match
    and one edge from each to the smallest name is enough. This avoids pairwise comparisons. Most
    splits occur only once, and for those only a hash is shuffled.
    """
    normalised_name = F.col("folded")
    position = F.col("place")
    split_key = ["team", "head", "tail"]
    splits = (
        name_team_counts.filter(F.col("team").isNotNull())
        .select(
            "team",
            "folded",
            F.explode(F.sequence(F.lit(0), F.length(normalised_name))).alias("place"),
        )
        .withColumn("skipped", F.explode(F.lit([0, 1])))
        .filter(position + F.col("skipped") <= F.length(normalised_name))
        .select(
            "folded",
            "team",
            F.left(normalised_name, position).alias("head"),
            F.substr(normalised_name, position + F.col("skipped") + 1).alias("tail"),
        )
    )
    splits = splits.withColumn("code", F.xxhash64(*split_key))
    duplicate_hashes = splits.groupBy("code").count().filter("count > 1")
    splits = materialize(
        split_by_key_bitmap(splits, duplicate_hashes, ["code"])[0].drop("code"),
        "recurring-cuts",
    )
    shared_splits = (
        splits.groupBy(*split_key)
        .agg(
            F.min(normalised_name).alias("smallest"),
            F.max(normalised_name).alias("greatest"),
        )
        .filter(F.col("smallest") != F.col("greatest"))
    )
    return join_lookup(splits, shared_splits, split_key, "inner").select(
        "folded", "smallest"
    )

"""Disambiguation of players who share a name into separate careers.

Two signals distinguish players:

* *Transfers.* Teams connected by player transfers form a circuit. A name that appears regularly in
  two circuits, with no team-mates moving between them, is treated as two players.
* *Schedule conflicts.* Within a circuit, one player cannot appear regularly for two teams in the
  same weeks.

A single match for a team is not used as evidence, as it may be a guest appearance or a data error.
Both signals come from per-name or per-team aggregates, avoiding pairwise comparison of appearances.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.functions.metrics import most_frequent
from creasebook.functions.scoring import is_valid_name
from creasebook.operators.components import with_connected_component
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize

# Key of a candidate player: name and circuit, plus the team if the name is ambiguous in the circuit.
_PERSON_KEY = ("player", "circuit", "own_side")


def separate_namesakes(
    appearances: DataFrame,
    min_matches: int = 4,
    min_conflicts: int = 2,
    min_transfers: int = 2,
) -> DataFrame:
    """Assign a ``career`` label to each combination of ``player``, ``team`` and ``season``.

    ``appearances`` is the output of ``players.records.extract_appearances``. The label is the
    player name, followed by the career's first team when ``namesakes`` exceeds 1.

    Two teams are in the same circuit if at least ``min_transfers`` players moved between them. A
    name is ambiguous in a circuit if it has at least ``min_conflicts`` same-week schedule
    conflicts. It then gets one career per team, because transfers cannot be attributed to a
    specific player. Candidates with fewer than ``min_matches`` regular matches are merged into the
    name's longest career; if the name is shared, this is a guess and ``is_certain`` is false.
    """
    team_seasons = materialize(_aggregate_team_seasons(appearances), "spells")
    with_circuits = materialize(
        join_lookup(
            team_seasons, _infer_circuits(team_seasons, min_transfers), ["team"]
        ),
        "placed-spells",
    )
    with_person_key = join_lookup(
        with_circuits, _count_schedule_conflicts(with_circuits), ["player", "circuit"]
    ).withColumn("own_side", F.when(F.col("clashes") >= min_conflicts, F.col("side")))
    return join_lookup(
        with_person_key, _label_careers(with_person_key, min_matches), _PERSON_KEY
    ).select(
        *("player", "team", "season", "career", "namesakes", "is_certain"),
        *("match_count", "first_date", "last_date"),
    )


def _is_regular() -> Column:
    return F.col("match_count") > 1


def _aggregate_team_seasons(appearances: DataFrame) -> DataFrame:
    """Aggregate appearances by player, team and season; ``weeks`` is a bitmask of weeks played."""
    week = (F.dayofyear("match_date") / 7).cast("int")
    return (
        appearances.filter(is_valid_name("player") & is_valid_name("team"))
        .groupBy("player", "team", "season")
        .agg(
            F.count("*").alias("match_count"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), week)).alias(
                "weeks"
            ),
        )
    )


def _infer_circuits(team_seasons: DataFrame, min_transfers: int) -> DataFrame:
    """Map each ``team`` name to its canonical team (``side``) and that team's ``circuit``.

    The canonical team is the most common primary team among its players. This is normally the name
    itself, but a misspelling resolves to the correct name, under which its players mostly appear.
    Remapping a name requires at least ``min_transfers`` players, as one is not enough evidence.
    """
    primary_teams = materialize(
        team_seasons.groupBy("player", "season").agg(
            most_frequent("team", "match_count").alias("side"),
            F.count_if(_is_regular()).alias("regular_teams"),
        ),
        "main-teams",
    )
    canonical_teams = (
        join_lookup(team_seasons, primary_teams, ["player", "season"])
        .groupBy("team", "side")
        .agg(F.count("*").alias("players"))
        .groupBy("team")
        .agg(
            F.when(
                F.max("players") >= min_transfers, most_frequent("side", "players")
            ).alias("side")
        )
        .withColumn("side", F.coalesce("side", "team"))
    )
    # Each window partition has only one row per season.
    previous_team = F.lag("side").over(Window.partitionBy("player").orderBy("season"))
    transfer_edges = (
        primary_teams.filter(F.col("regular_teams") == 1)
        .withColumn("previous", previous_team)
        .filter(F.col("previous") != F.col("side"))
        .groupBy(
            F.least("side", "previous").alias("a"),
            F.greatest("side", "previous").alias("b"),
        )
        .agg(F.count_distinct("player").alias("movers"))
        .filter(F.col("movers") >= min_transfers)
    )
    return with_connected_component(
        canonical_teams, "side", transfer_edges.select("a", "b"), "circuit"
    )


def _count_schedule_conflicts(team_seasons: DataFrame) -> DataFrame:
    """Count, per name and circuit, how often it appears for an additional team in the same week."""
    weeks_played = F.bit_count(F.bit_or("weeks"))
    return (
        team_seasons.filter(_is_regular())
        .groupBy("player", "circuit", "season", "side")
        .agg(F.bit_or("weeks").alias("weeks"))
        .groupBy("player", "circuit", "season")
        .agg((F.sum(F.bit_count("weeks")) - weeks_played).alias("clashes"))
        .groupBy("player", "circuit")
        .agg(F.sum("clashes").alias("clashes"))
    )


def _label_careers(team_seasons: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``career`` label and ``namesakes`` count for each candidate player."""
    regular_matches = F.sum(F.when(_is_regular(), F.col("match_count")).otherwise(0))
    first_team = F.min_by("side", F.struct(~_is_regular(), "first_date", "side"))
    candidates = materialize(
        team_seasons.groupBy(*_PERSON_KEY).agg(
            regular_matches.alias("regular_matches"), first_team.alias("first_side")
        ),
        "careers",
    )
    has_min_matches = F.col("regular_matches") >= min_matches
    name_stats = candidates.groupBy("player").agg(
        F.greatest(F.count_if(has_min_matches), F.lit(1)).alias("namesakes"),
        most_frequent("first_side", "regular_matches").alias("main_side"),
    )
    label_team = F.when(has_min_matches, F.col("first_side")).otherwise(
        F.col("main_side")
    )
    label = F.when(
        F.col("namesakes") > 1, F.format_string("%s (%s)", "player", label_team)
    )
    is_certain = has_min_matches | (F.col("namesakes") == 1)
    career_cols = {"career": F.coalesce(label, "player"), "is_certain": is_certain}
    return join_lookup(candidates, name_stats, ["player"]).withColumns(career_cols)

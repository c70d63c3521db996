"""Apply all cleaning steps at once, producing drop-in input tables for any other job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.concurrency import run_concurrently
from creasebook.functions.scoring import NA
from creasebook.operators.enrich import filter_to_dated_matches, summarise_matches
from creasebook.operators.joins import join_lookup
from creasebook.operators.totals import compute_career_stats
from creasebook.players.records import extract_lineups
from creasebook.quality.deliveries import passes_all_rules, split_duplicate_candidates
from creasebook.quality.names import player_name_clusters, team_name_clusters
from creasebook.quality.namesakes import separate_namesakes
from creasebook.sources.scratch import materialize

_TEAM_COLUMN_BY_ROLE = {"batsman": "batting_team", "bowler": "bowling_team"}


@dataclass(frozen=True)
class People:
    """Entity resolution for players: merges misspellings and disambiguates shared names by team.

    ``roster`` has one row per raw ``name`` and ``team_name``, with the resolved ``person``, the
    canonical ``team``, and an ``is_shared`` flag for names used by several players. ``person`` is
    null when a shared name cannot be disambiguated.
    """

    roster: DataFrame

    @classmethod
    def of(cls, deliveries: DataFrame, matches: DataFrame) -> "People":
        balls = _replace_missing_with_null(deliveries)
        player_mapping, team_mapping = run_concurrently(
            balls.sparkSession,
            lambda cluster_fn: cluster_fn(balls).select("name", "canonical"),
            [player_name_clusters, team_name_clusters],
        )
        raw_lineups = extract_lineups(balls).toDF("name", "team_name", "match_id")
        lineups = join_lookup(
            raw_lineups, player_mapping.toDF("name", "player"), ["name"]
        )
        lineups = join_lookup(
            lineups, team_mapping.toDF("team_name", "team"), ["team_name"]
        )
        lineups = materialize(lineups, "respelt-lineups")

        appearances = filter_to_dated_matches(
            lineups.select("player", "team", "match_id").distinct(), matches
        )
        namesakes = materialize(
            separate_namesakes(appearances).filter("namesakes > 1"), "namesakes"
        )
        resolved_careers = (
            namesakes.filter("is_certain").select("player", "team", "career").distinct()
        )
        shared_names = namesakes.select("player", "namesakes").distinct()
        name_mapping = join_lookup(
            lineups.drop("match_id").distinct(), resolved_careers, ["player", "team"]
        )
        is_shared = F.col("namesakes").isNotNull()
        roster = join_lookup(name_mapping, shared_names, ["player"]).select(
            *("name", "team_name", "team"),
            F.when(is_shared, F.col("career"))
            .otherwise(F.col("player"))
            .alias("person"),
            is_shared.alias("is_shared"),
        )
        return cls(materialize(roster, "roster"))

    def rename(self, df: DataFrame) -> DataFrame:
        """Replace 'NA' with null and map ``batsman``, ``bowler`` and teams to canonical names.

        ``df`` holds deliveries, or totals grouped by team and optionally by player. Each role
        requires a join, so where possible aggregate first and rename afterwards.
        """
        df = _replace_missing_with_null(df)
        for role_col, team_col in _TEAM_COLUMN_BY_ROLE.items():
            lookup = self.roster.withColumnsRenamed(
                {"name": role_col, "team_name": team_col}
            )
            replacements = {role_col: F.col("person"), team_col: F.col("team")}
            if role_col not in df.columns:
                lookup = lookup.select(team_col, "team").distinct()
                replacements = {team_col: F.col("team")}
            if role_col in df.columns or team_col in df.columns:
                df = (
                    join_lookup(df, lookup, list(replacements))
                    .withColumns(replacements)
                    .select(*df.columns)
                )
        return df

    def sound_balls(self, deliveries: DataFrame) -> DataFrame:
        """Return valid deliveries, deduplicated after name resolution but keeping their raw names.

        Only rows from overs with a repeated ball are renamed and compared.
        """
        candidates, unique_rows = split_duplicate_candidates(deliveries)
        name_columns = [*_TEAM_COLUMN_BY_ROLE, *_TEAM_COLUMN_BY_ROLE.values()]
        deduplicated = (
            self.rename(
                candidates.filter(passes_all_rules()).withColumn(
                    "written", F.struct(*name_columns)
                )
            )
            .groupBy(*deliveries.columns)
            .agg(F.min("written").alias("written"))
            .withColumns({name: F.col("written")[name] for name in name_columns})
        )
        return unique_rows.filter(passes_all_rules()).unionByName(
            deduplicated.drop("written")
        )

    def named_in(self, players: DataFrame) -> DataFrame:
        """Return, as ``player``, every person that a name in ``players`` may refer to."""
        listed_names = players.select(F.col("player").alias("name"))
        return self.roster.join(listed_names, "name", "left_semi").select(
            F.col("person").alias("player")
        )

    def values(self, player_values: DataFrame) -> DataFrame:
        """Look up each person's ``auction_value`` under any spelling, ignoring shared names."""
        unambiguous_names = self.roster.filter("NOT is_shared AND person IS NOT NULL")
        matched_values = unambiguous_names.join(
            player_values.withColumnRenamed("player", "name").dropna(), "name"
        )
        priority = F.struct(F.col("name") == F.col("person"), "auction_value")
        value = F.max_by("auction_value", priority).alias("auction_value")
        return matched_values.groupBy(F.col("person").alias("player")).agg(value)


def clean_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return valid, deduplicated deliveries with names resolved by ``People.rename``.

    If a shared name cannot be disambiguated, that role is null. The delivery still counts for the
    opponent, but the null player should be excluded from any player list.
    """
    people = People.of(deliveries, matches)
    return people.rename(people.sound_balls(deliveries))


def compute_clean_career_stats(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Run ``compute_career_stats`` on the cleaned tables, resolving names after aggregation."""
    people = People.of(deliveries, matches)
    valid_deliveries = people.sound_balls(deliveries)
    return compute_career_stats(
        valid_deliveries, clean_matches(matches), exclude_na=True, rename=people.rename
    )


def clean_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the earliest date and venue, so joins do not duplicate balls."""
    return summarise_matches(matches).select("match_id", "match_date", "match_venue")


def _replace_missing_with_null(df: DataFrame) -> DataFrame:
    name_columns = [
        name
        for name in (*_TEAM_COLUMN_BY_ROLE, *_TEAM_COLUMN_BY_ROLE.values())
        if name in df.columns
    ]
    return df.replace(NA, None).replace("", None, name_columns)

"""Data quality tests that cannot be expressed in SQL: previews, name clustering and namesakes."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from creasebook.auction.queries import auction_targets, cleaned_auction_targets
from creasebook.operators.sql import BALLS_WITH_SEASON
from creasebook.players.records import extract_appearances
from creasebook.quality import names, queries
from creasebook.quality.cleaning import clean_deliveries, clean_matches
from creasebook.quality.deliveries import quarantine_invalid_deliveries
from creasebook.quality.namesakes import separate_namesakes
from creasebook.schemas import DELIVERIES_SCHEMA
from creasebook.sources.league import LeagueReader
from tests.brute_force import components, is_within_one_edit
from tests.builders import make_deliveries_df, make_matches_df
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows


def test_preview_prints_both_tables_and_returns_source_rows(spark, odd_dir, capsys):
    preview_counts = Counter(
        tuple(row) for row in queries.preview_tables(spark, odd_dir).collect()
    )
    columns = "match_id, inning, batsman, bowler, season"
    source_rows = fetch_sql_rows(odd_dir, f"SELECT {columns} FROM {BALLS_WITH_SEASON}")
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(source_rows)
    stdout = capsys.readouterr().out
    assert "umpire2" in stdout and "bowling_team" in stdout


def test_clean_and_quarantine_union_equals_input_after_retry(
    spark, odd_dir, warehouse, stopped_before
):
    clean_table = warehouse["clean"]
    quarantine_table = warehouse["quarantine"]
    with stopped_before("/clean/"):
        quarantine_invalid_deliveries(
            LeagueReader(spark, odd_dir).deliveries, clean_table, quarantine_table
        )
    quarantine_invalid_deliveries(
        LeagueReader(spark, odd_dir).deliveries, clean_table, quarantine_table
    )
    combined_df = clean_table.read().union(quarantine_table.read().drop("failed_rules"))
    assert_matches_sql(combined_df, odd_dir, "FROM deliveries")


def brute_force_name_clusters(deliveries_df):
    name_counts = Counter()
    teams_by_name = defaultdict(set)
    for role_cols in ("batsman", "batting_team"), ("bowler", "bowling_team"):
        for name, team, count in (
            deliveries_df.dropna(subset=role_cols[0])
            .groupBy(*role_cols)
            .count()
            .collect()
        ):
            name_counts[name] += count
            teams_by_name[name] |= {team} - {None}
    normalized = {
        n: re.sub(r"(?a)\s", "", unicodedata.normalize("NFC", n).lower())
        for n in name_counts
    }
    edges = [
        (a, b)
        for a, b in combinations(name_counts, 2)
        if normalized[a] == normalized[b]
        or (
            teams_by_name[a] & teams_by_name[b]
            and is_within_one_edit(normalized[a], normalized[b])
        )
    ]
    return [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda n: (-name_counts[n], n)),
            len(cluster),
        )
        for cluster in components(name_counts, edges)
        for name in cluster
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_name_clusters_match_brute_force(spark, request, folder):
    deliveries_df = LeagueReader(spark, request.getfixturevalue(folder)).deliveries
    assert_rows_equal(
        names.player_name_clusters(deliveries_df),
        brute_force_name_clusters(deliveries_df),
    )


def test_name_clusters_follow_long_chains_of_single_code_point_edits(spark):
    rng = random.Random(5)
    alphabet = ["a", "A", "b", "é", "é", "\U0001d406", " ", "\x0b", "\xa0"]
    rows = [
        {"batsman": "x" * length, "batting_team": "Chain"} for length in range(1, 40)
    ]
    rows += [
        {
            "bowler": "".join(rng.choices(alphabet, k=rng.randrange(9))),
            "bowling_team": team,
        }
        for team in ("P", "Q", "R", None)
        for _ in range(80)
    ]
    deliveries_df = make_deliveries_df(spark, rows)
    assert_rows_equal(
        names.player_name_clusters(deliveries_df),
        brute_force_name_clusters(deliveries_df),
    )


def test_namesakes_are_split_by_dates_and_teammates(spark):
    # Two teammates move with "Mover" from the Ants to the Bees; none move with "Far" to the Owls.
    squads = {
        ("Ants", 2010): ["Twin", "Mover", "Far", "M1", "M2", "A1", "A2"],
        ("Bees", 2010): ["Twin", "B1", "B2"],
        ("Bees", 2011): ["Mover", "M1", "M2", "B1"],
        ("Owls", 2011): ["Far", "O1", "O2"],
    }
    lineups = [
        (team, date(year, month, 1), squad)
        for (team, year), squad in squads.items()
        for month in (3, 4, 5, 6)
    ]
    misspelt_team = ("Antts", date(2010, 4, 15), squads["Ants", 2010])
    guest_appearance = ("Owls", date(2011, 4, 2), ["Mover", "O1"])
    lineups += [misspelt_team, guest_appearance]
    match_rows = [
        {"match_id": id_, "match_date": day} for id_, (_, day, _) in enumerate(lineups)
    ]
    delivery_rows = [
        {"match_id": id_, "batsman": player, "batting_team": team}
        for id_, (team, _, squad) in enumerate(lineups)
        for player in squad
    ]
    appearances_df = extract_appearances(
        make_deliveries_df(spark, delivery_rows), make_matches_df(spark, match_rows)
    )
    stints_df = separate_namesakes(appearances_df).filter(
        "player IN ('Twin', 'Mover', 'Far')"
    )
    careers_df = stints_df.groupBy("career").sum("match_count")
    expected = {
        "Twin (Ants)": 5,
        "Twin (Bees)": 4,
        "Far (Ants)": 5,
        "Far (Owls)": 4,
        "Mover": 10,
    }
    assert dict(careers_df.collect()) == expected


def test_namesake_separation_preserves_all_appearances(spark, odd_dir):
    stints_df = queries.namesake_separation(spark, odd_dir).filter("career IS NOT NULL")
    expected_sql = f"""
        SELECT player, team, season, count(DISTINCT match_id) AS match_count FROM (
            SELECT unnest([batsman, bowler]) AS player,
                unnest([batting_team, bowling_team]) AS team, season, match_id
            FROM {BALLS_WITH_SEASON} WHERE season IS NOT NULL)
        WHERE player NOT IN ('', 'NA') AND team NOT IN ('', 'NA') GROUP BY ALL"""
    assert_matches_sql(
        stints_df.select("player", "team", "season", "match_count"),
        odd_dir,
        expected_sql,
    )


def test_synthetic_namesakes_are_disambiguated(spark, large_dir):
    """Give pairs of regular players the same alias and use their real names as ground truth."""
    reader = LeagueReader(spark, large_dir)
    main_stints = fetch_sql_rows(
        large_dir,
        f"""SELECT batsman, mode((batting_team, season)) FROM {BALLS_WITH_SEASON}
        WHERE batsman <> '' GROUP BY 1 HAVING count(*) BETWEEN 300 AND 5000 ORDER BY 1""",
    )
    sampled_stints = random.Random(6).sample(main_stints, 200)
    aliases = {
        name: f"Namesake {index // 2}" for index, (name, _) in enumerate(sampled_stints)
    }
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    deliveries_df = reader.deliveries.withColumns(
        {
            role: F.coalesce(alias_map[F.col(role)], role)
            for role in ("batsman", "bowler")
        }
    )
    stint_rows = separate_namesakes(
        extract_appearances(deliveries_df, reader.matches)
    ).collect()

    career_by_stint = {
        (row.player, row.team, row.season): row.career for row in stint_rows
    }
    resolved_careers = [
        career_by_stint[(aliases[name], *team_season)]
        for name, team_season in sampled_stints
    ]
    assert (
        sum(a != b for a, b in zip(resolved_careers[::2], resolved_careers[1::2])) >= 90
    )

    split_names = {row.player for row in stint_rows if row.namesakes > 1}
    unaliased_names = {name for name, _ in main_stints} - set(aliases)
    assert len(split_names & unaliased_names) <= 0.05 * len(unaliased_names)


def test_cleaning_deduplicates_drops_invalid_rows_and_resolves_names(spark):
    # "J Twin" plays for the Ants and the Bees in the same four weeks, and is misspelt once.
    teams = ["Ants"] * 4 + ["Bees"] * 4
    match_dates = [date(2010, 4, day) for day in (1, 8, 15, 22)] * 2
    match_rows = [
        {"match_id": id_, "match_date": day} for id_, day in enumerate(match_dates)
    ]
    base_row = {
        "inning": 1,
        "over": 0,
        "ball": 1,
        "batsman": "J Twin",
        "bowler": "B Owler",
    }
    base_row |= {"batsman_runs": 1, "extra_runs": 0, "total_runs": 1, "is_wicket": 0}
    delivery_rows = [
        base_row | {"match_id": id_, "batting_team": team}
        for id_, team in enumerate(teams)
    ]
    delivery_rows += [
        delivery_rows[0] | {"ball": 2, "batsman": "J Twinn", "bowler": "b  owler"},
        delivery_rows[0] | {"match_id": 99},
        delivery_rows[0] | {"ball": 3, "batting_team": None},
        delivery_rows[0] | {"dismissal_kind": "NA"},
        delivery_rows[0] | {"total_runs": 44},
        delivery_rows[0] | {"batsman": None},
    ]
    cleaned_df = clean_deliveries(
        make_deliveries_df(spark, delivery_rows), make_matches_df(spark, match_rows)
    )
    assert cleaned_df.columns == DELIVERIES_SCHEMA.names
    assert_rows_equal(cleaned_df.groupBy("bowler").count(), [("B Owler", 11)])
    expected_batters = [("J Twin (Ants)", 6), ("J Twin (Bees)", 4), (None, 1)]
    assert_rows_equal(cleaned_df.groupBy("batsman").count(), expected_batters)


def test_clean_matches_removes_duplicates(spark, odd_dir):
    matches_df = LeagueReader(spark, odd_dir).matches
    cleaned_rows = [tuple(row) for row in clean_matches(matches_df).collect()]
    assert len(cleaned_rows) == len({match_id for match_id, *_ in cleaned_rows})
    assert_rows_equal(clean_matches(matches_df.union(matches_df)), cleaned_rows)


def test_cleaned_auction_targets_exclude_unresolved_shared_name(spark, large_dir):
    def get_top_two_hard_hitters(targets):
        return sorted((row for row in targets if row.category == "hard_hitters"))[:2]

    shared_name_row, runner_up = get_top_two_hard_hitters(
        auction_targets(spark, large_dir).collect()
    )
    cleaned_rows = cleaned_auction_targets(spark, large_dir).collect()
    top_hitter, _ = get_top_two_hard_hitters(cleaned_rows)
    assert (
        top_hitter.metric_value
        < 2 * runner_up.metric_value
        < shared_name_row.metric_value
    )
    assert not {shared_name_row.player, None} & {row.player for row in cleaned_rows}

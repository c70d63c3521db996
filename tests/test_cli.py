"""End-to-end CLI tests, from input files to output tables."""

import pytest

from creasebook import catalog
from creasebook.cli import main
from creasebook.sources.warehouse import load_table
from tests.builders import (
    format_csv_line,
    make_csv_records,
    make_deliveries_df,
    make_matches_df,
    make_yearly_matches,
    write_csv_files,
    write_league,
)
from tests.comparison import assert_rows_equal
from tests.odd_league import START

BALL = {
    "match_id": 2020,
    "inning": 1,
    "over": 0,
    "ball": 1,
    "total_runs": 4,
    "bowler": "NA",
}


def write_csv_folder(folder, table_name, rows):
    return write_csv_files(
        folder,
        make_csv_records("a.csv", [format_csv_line(table_name, row) for row in rows]),
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    output = capsys.readouterr().out
    for name, query in catalog.get_all_queries().items():
        assert name in output and query.__doc__ in output


def test_query_prints_stores_or_exports_result(spark, odd_dir, tmp_path, capsys):
    query_args = ["query", "host_city_count", odd_dir]
    main(query_args)
    output = capsys.readouterr().out
    assert "city_count" in output

    main([*query_args, "--table", str(tmp_path / "table")])
    main(["show", str(tmp_path / "table")])
    assert capsys.readouterr().out == output

    main([*query_args, "--csv", str(tmp_path / "csv")])
    assert [file.read_text() for file in tmp_path.glob("csv/*.csv")] == [
        "city_count\n5\n"
    ]
    with pytest.raises(SystemExit):
        main([*query_args, "--csv", str(tmp_path / "csv")])
    assert "already exists" in capsys.readouterr().err


def test_query_applies_threshold_and_purse_options(spark, tmp_path, capsys):
    league_dir = write_league(
        tmp_path, deliveries=[BALL, BALL | {"bowler": "Miser", "total_runs": 0}]
    )
    main(
        [
            "query",
            "economical_bowlers",
            league_dir,
            "--min-balls",
            "1",
            "--list-length",
            "1",
        ]
    )
    output = capsys.readouterr().out
    assert "Miser" in output and "NA" not in output
    with pytest.raises(ValueError, match="purse of 5"):
        main(
            [
                "query",
                "player_spending_limits",
                league_dir,
                "--purse",
                "5",
                "--team",
                "Ants",
            ]
        )
    with pytest.raises(SystemExit):
        main(["query", "host_city_count", league_dir, "--purse", "5"])
    assert "takes no purse" in capsys.readouterr().err


def test_analyse_exports_six_shortlists_and_supports_incremental_ingest(
    spark, tmp_path, capsys
):
    matches_dir = write_csv_folder(
        tmp_path / "matches", "league_matches", make_yearly_matches(2020)
    )
    deliveries_dir = write_csv_folder(tmp_path / "balls", "deliveries", [BALL])
    main(["analyse", matches_dir, deliveries_dir, str(tmp_path / "out")])
    assert "total_boundaries" in capsys.readouterr().out
    assert len(list(tmp_path.glob("out/exports/*/*.csv"))) == 6

    main(["present", str(tmp_path / "out"), str(tmp_path / "out"), "--min-balls", "1"])
    assert len(list(tmp_path.glob("out/presentation/[a-z]*"))) == 11
    (bid_list_file,) = tmp_path.glob("out/presentation/auction_targets/*.csv")
    assert "economical_bowlers,1,NA,24.0,true" in bid_list_file.read_text()

    incremental_dir = write_csv_folder(
        tmp_path / "later", "deliveries", [BALL | {"ball": 2}]
    )
    main(["ingest", incremental_dir, str(tmp_path / "out")])
    stored_df = load_table(spark, str(tmp_path / "out" / "deliveries"))
    assert_rows_equal(stored_df.select("ball", "season"), [(1, 2020), (2, 2020)])


def test_ingest_merge_and_stream_share_a_warehouse(spark, tmp_path, warehouse):
    input_dir = write_csv_folder(
        tmp_path / "inbox", "deliveries", [BALL, BALL | {"ball": 2}]
    )
    correction = BALL | {
        "message_id": 1,
        "sent_at": START,
        "is_void": False,
        "total_runs": 6,
    }
    feed_dir = write_league(tmp_path / "feed", ball_feed=[correction])

    main(["ingest", input_dir, warehouse.folder, "--null-value", "NA"])
    main(["merge", "ball_feed", feed_dir, warehouse.folder])
    main(["stream", "scoreboard", feed_dir, warehouse.folder])

    stored_df = load_table(spark, f"{warehouse.folder}/deliveries")
    assert_rows_equal(
        stored_df.select("ball", "total_runs", "bowler"), [(1, 6, "NA"), (2, 4, None)]
    )
    assert_rows_equal(warehouse["scoreboard"].read().select("balls", "runs"), [(1, 6)])


def test_derived_tables_reflect_revisions_in_sql_queries(
    spark, tmp_path, warehouse, capsys
):
    warehouse["deliveries"].write(make_deliveries_df(spark, [BALL]))
    warehouse["league_matches"].write(make_matches_df(spark, []))
    (late_match,) = make_yearly_matches(2020)
    late_match |= {"revision_id": 1, "revised_at": START, "match_venue": "Oval"}
    revisions_dir = write_league(tmp_path / "revisions", match_revisions=[late_match])

    main(["merge", "match_revisions", revisions_dir, warehouse.folder])
    main(["derive", warehouse.folder, "--by-season"])
    statement = "SELECT match_venue || season || ball_result FROM deliveries_v03"
    main(["sql", warehouse.folder, statement])
    assert "Oval2020boundary" in capsys.readouterr().out

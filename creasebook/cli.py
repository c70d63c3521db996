"""Twenty20 cricket analytics and auction planning on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from creasebook import catalog
from creasebook.plans import derived_tables, merges
from creasebook.plans.analysis_run import run_analysis
from creasebook.plans.loading import INPUT_FORMATS, CsvInput
from creasebook.plans.presentation import run_presentation
from creasebook.reports.venues import DEFAULT_VENUE
from creasebook.session import build_session
from creasebook.sources.csv_export import export_csv
from creasebook.sources.league import LeagueReader
from creasebook.sources.warehouse import Warehouse, load_table, save_table
from creasebook.streaming import csv_ingest, deliveries, live_feed
from creasebook.thresholds import ShortlistThresholds

_THRESHOLD_OPTIONS = {
    "--list-length": {"type": int, "metavar": "N", "help": "names per shortlist"},
    "--min-balls": {
        "type": int,
        "metavar": "N",
        "help": "balls faced or bowled to qualify",
    },
    "--all-rounder-balls-bowled": {"type": int, "metavar": "N"},
    "--min-seasons": {
        "type": int,
        "metavar": "N",
        "help": "for anchors and hard hitters",
    },
    "--anchor-strike-rate": {"type": float, "metavar": "RATE"},
    "--exclude-na": {
        "action": "store_const",
        "const": True,
        "help": "'NA' is no dismissal",
    },
}

_STREAMING_JOBS: dict[
    str, Callable[[LeagueReader, Warehouse, str | None], StreamingQuery]
] = {
    "scoreboard": lambda reader, warehouse, interval: live_feed.keep_scoreboard(
        reader.stream("ball_feed"), warehouse, interval=interval
    ),
    "windows": lambda reader, warehouse, interval: live_feed.keep_scoring_windows(
        reader.stream("ball_feed"), warehouse, interval=interval
    ),
    "spells": lambda reader, warehouse, interval: live_feed.keep_bowling_spells(
        reader.stream("ball_feed"), warehouse, interval=interval
    ),
    "shortlists": lambda reader, warehouse, interval: deliveries.keep_shortlists(
        reader.stream("deliveries"), warehouse, interval=interval
    ),
    "venues": lambda reader, warehouse, interval: deliveries.maintain_venue_runs(
        reader.stream("deliveries"), reader.matches, warehouse, interval=interval
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("creasebook").setLevel(logging.INFO)
    try:
        args.run(build_session(args.local_cores), args)
    except argparse.ArgumentError as exc:
        parser.error(str(exc))
    except (FileExistsError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{query.__doc__}")


def _get_provided_args(args: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _parse_thresholds(args: argparse.Namespace) -> ShortlistThresholds:
    return ShortlistThresholds(
        **_get_provided_args(
            args, [field.name for field in fields(ShortlistThresholds)]
        )
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog.get_all_queries()[args.name]
    options = _get_provided_args(args, ["purse", "team", "output"])
    if _parse_thresholds(args) != ShortlistThresholds():
        options["marks"] = _parse_thresholds(args)
    if unsupported_options := sorted(
        options.keys() - inspect.signature(query).parameters
    ):
        raise argparse.ArgumentError(
            None, f"{args.name} takes no {' or '.join(unsupported_options)}"
        )
    result = query(spark, args.data_dir, **options)
    if args.csv:
        export_csv(result, args.csv)
    elif args.table:
        save_table(result, args.table)
    else:
        result.show(args.rows, truncate=False)


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    source = CsvInput(args.matches, args.deliveries, args.format, args.null_value)
    summary = run_analysis(spark, source, args.output, args.venue)
    summary.filter("position <= 3").orderBy("report", "position").show(
        50, truncate=False
    )


def _run_present(spark: SparkSession, args: argparse.Namespace) -> None:
    source = args.source
    if args.deliveries:
        source = CsvInput(args.source, args.deliveries, args.format, args.null_value)
    exported_cells = run_presentation(
        spark, source, args.values, args.output, _parse_thresholds(args)
    )
    exported_cells.groupBy("report").count().toDF("export", "cells").orderBy(
        "export"
    ).show(truncate=False)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = LeagueReader(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse)
    merge_fn = (
        merges.merge_ball_feed
        if args.changes == "ball_feed"
        else merges.merge_match_revisions
    )
    merge_fn(warehouse, reader.table(args.changes))


def _run_derive(spark: SparkSession, args: argparse.Namespace) -> None:
    derived_tables.rebuild_derived_tables(
        Warehouse(spark, args.warehouse), args.by_season
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).register_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    query = csv_ingest.ingest_folder(
        args.folder, warehouse, args.null_value, interval=args.every
    )
    query.awaitTermination()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = LeagueReader(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse)
    _STREAMING_JOBS[args.job](reader, warehouse, args.every).awaitTermination()


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    load_table(spark, args.path).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creasebook", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N local cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_arguments = {
        "data_dir": {"help": "folder with one <table>.parquet per input table"},
        "warehouse": {"help": "folder of the stored tables"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
        "--format": {"choices": INPUT_FORMATS, "default": "files"},
        "--null-value": {"metavar": "TEXT", "help": "text to load as null, such as NA"},
        "--every": {"metavar": "INTERVAL", "help": "keep running, e.g. '10 seconds'"},
    }

    def add_command(
        name: str, handler: Callable, summary: str, *arguments: str | tuple[str, dict]
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            flag, options = (
                (argument, shared_arguments[argument])
                if isinstance(argument, str)
                else argument
            )
            subparser.add_argument(flag, **options)

    subparsers.add_parser("list", help="list the queries")
    add_command(
        "query",
        _run_query,
        "run one query and print, store or export its result",
        (
            "name",
            {
                "choices": catalog.get_all_queries(),
                "metavar": "name",
                "help": "see 'list'",
            },
        ),
        "data_dir",
        "--rows",
        ("--csv", {"metavar": "FOLDER", "help": "export as CSV"}),
        ("--table", {"metavar": "FOLDER", "help": "store as a table"}),
        (
            "--output",
            {
                "metavar": "FOLDER",
                "help": "where a job keeps the tables that it writes",
            },
        ),
        (
            "--purse",
            {"type": float, "help": "the budget to divide into spending limits"},
        ),
        (
            "--team",
            {"help": "the existing team whose needs the spending limits follow"},
        ),
        *_THRESHOLD_OPTIONS.items(),
    )
    add_command(
        "analyse",
        _run_analyse,
        "load CSV files and produce all shortlists and reports; run again to finish after a stop",
        ("matches", {"help": "match CSV file, folder or pattern"}),
        ("deliveries", {"help": "ball-by-ball CSV file, folder or pattern"}),
        ("output", {"help": "folder for the tables and exports"}),
        "--format",
        ("--venue", {"default": DEFAULT_VENUE, "help": "venue of the report by year"}),
        "--null-value",
    )
    add_command(
        "present",
        _run_present,
        "export the bid list and ten chart tables as CSV; run again to finish after a stop",
        ("source", {"help": "output folder of 'analyse', or the match CSV input"}),
        (
            "deliveries",
            {"nargs": "?", "help": "the ball-by-ball CSV input, after the match input"},
        ),
        ("output", {"help": "folder for the exports"}),
        (
            "--values",
            {"metavar": "TABLE", "help": "Parquet table of player and auction_value"},
        ),
        "--format",
        "--null-value",
        *_THRESHOLD_OPTIONS.items(),
    )
    add_command(
        "merge",
        _run_merge,
        "apply corrections to the stored deliveries or matches",
        ("changes", {"choices": ("ball_feed", "match_revisions")}),
        "data_dir",
        "warehouse",
    )
    add_command(
        "derive",
        _run_derive,
        "refill the season and rebuild deliveries_v02 and deliveries_v03 from the stored tables",
        "warehouse",
        (
            "--by-season",
            {"action": "store_true", "help": "divide deliveries_v03 by season"},
        ),
    )
    add_command(
        "ingest",
        _run_ingest,
        "load the ball-by-ball CSV files that have arrived in a folder since the last run",
        ("folder", {}),
        "warehouse",
        "--null-value",
        "--every",
    )
    add_command(
        "stream",
        _run_stream,
        "bring a live table up to date",
        ("job", {"choices": _STREAMING_JOBS}),
        "data_dir",
        "warehouse",
        "--every",
    )
    add_command(
        "show", _run_show, "print rows of a stored table", ("path", {}), "--rows"
    )
    add_command(
        "sql",
        _run_sql,
        "run Spark SQL on stored tables",
        "warehouse",
        ("statement", {}),
        "--rows",
    )
    return parser

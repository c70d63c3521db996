"""Builders for small test tables from dictionary rows. Omitted columns default to null."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from creasebook.sources.league import TABLE_SCHEMAS

# Spark config that makes small tables behave like large ones: many partitions, no auto-broadcast.
MANY_TASKS_CONFIG = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_deliveries_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_table_df(spark, "deliveries", rows)


def make_matches_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_table_df(spark, "league_matches", rows)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, runs int"``."""
    struct = spark.createDataFrame([], schema).schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_yearly_matches(*years: int) -> list[dict]:
    """Return one match per year, using the year as ``match_id``."""
    return [{"match_id": year, "match_date": date(year, 4, 1)} for year in years]


def add_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table of the league dataset in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):04}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_league(data_dir: Path, **tables: list[dict]) -> str:
    """Write a league dataset with the given tables, leaving all others empty. Return its path."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def format_csv_line(table_name: str, row: dict) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(
        format_field(row.get(name)) for name in TABLE_SCHEMAS[table_name].names
    )


def make_csv_records(file_name: str, lines: list[str]) -> list[dict]:
    """Return the records of a CSV file with a header and the given data lines."""
    return [
        {"file_name": file_name, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(["any,header", *lines], 1)
    ]


def write_csv_files(output_dir: Path, records: list[dict], line_end: str = "\n") -> str:
    """Write records to CSV files. Records must already be ordered within each file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name in {record["file_name"] for record in records}:
        lines = (
            r["record_text"] + line_end for r in records if r["file_name"] == file_name
        )
        (output_dir / file_name).write_bytes("".join(lines).encode())
    return str(output_dir)


def make_full_match_deliveries(spark: SparkSession, n_matches: int) -> DataFrame:
    """Generate 240 valid deliveries per match, spread over three batters and two bowlers."""
    return spark.range(0, 240 * n_matches, numPartitions=2).selectExpr(
        "id div 240 AS match_id",
        "int(id div 120 % 2 + 1) AS inning",
        "int(id div 6 % 20) AS over",
        "int(id % 6 + 1) AS ball",
        "elt(int(id % 3 + 1), 'Archer', 'Brook', 'Cummins') AS batsman",
        "'Dravid' AS non_striker",
        "elt(int(id % 2 + 1), 'Edwards', 'Finch') AS bowler",
        *("1 AS batsman_runs", "0 AS extra_runs", "1 AS total_runs", "0 AS is_wicket"),
        *(
            f"'NA' AS {c}"
            for c in ("dismissal_kind", "player_dismissed", "fielder", "extras")
        ),
        *("'Ants' AS batting_team", "'Bees' AS bowling_team"),
    )

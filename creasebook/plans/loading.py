"""Loads CSV records into warehouse tables. An interrupted load can be safely rerun."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creasebook.concurrency import run_concurrently
from creasebook.schemas import CSV_RECORDS_SCHEMA
from creasebook.sources.csv_files import read_records
from creasebook.sources.csv_records import (
    find_bad_records,
    parse_valid_files,
    parse_valid_records,
)
from creasebook.sources.league import TABLE_SCHEMAS
from creasebook.sources.warehouse import SaveMode, StoredTable, Warehouse
from creasebook.table_names import DELIVERIES, MATCHES

_log = logging.getLogger(__name__)

# Supported input formats: raw CSV files, or a Parquet table of their records.
INPUT_FORMATS = ("files", "records")


@dataclass(frozen=True)
class CsvInput:
    """Paths and read options for the match and ball-by-ball CSV input."""

    matches: str
    deliveries: str
    format: str = "files"
    null_value: str | None = None

    def load_into(self, warehouse: Warehouse) -> list[DataFrame]:
        """Load the matches and deliveries tables, skipping any that exist, and return both."""
        if self.format not in INPUT_FORMATS:
            raise ValueError(f"unknown input format {self.format!r}")
        paths = {MATCHES: self.matches, DELIVERIES: self.deliveries}

        def load(table_name: str) -> DataFrame:
            if self.format == "files":
                return load_files(
                    warehouse, table_name, paths[table_name], self.null_value, "ignore"
                )
            records = warehouse.spark.read.schema(CSV_RECORDS_SCHEMA).parquet(
                paths[table_name]
            )
            schema = TABLE_SCHEMAS[table_name]
            return load_valid_files(
                warehouse, table_name, records, schema, self.null_value, "ignore"
            )

        return run_concurrently(warehouse.spark, load, paths)


def get_bad_records_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return the table holding the file, text and reason of each bad record for ``table_name``."""
    return warehouse[f"{table_name}_bad_records"]


def load_files(
    warehouse: Warehouse,
    table_name: str,
    path: str,
    null_value: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Load the match or delivery CSV files at ``path``, rejecting any file with a bad record."""
    if not warehouse[table_name].should_write(mode):
        return warehouse[table_name].read()
    schema = TABLE_SCHEMAS[table_name]
    records = read_records(warehouse.spark, path, schema, null_value)
    return load_valid_files(warehouse, table_name, records, schema, null_value, mode)


def load_valid_files(
    warehouse: Warehouse,
    table_name: str,
    records: DataFrame,
    schema: StructType,
    null_value: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Write the files that have no bad records to ``table_name`` and return the table."""
    table = warehouse[table_name]
    bad_records_table = get_bad_records_table(warehouse, table_name)
    if table.should_write(mode):
        bad_records_table.write(
            find_bad_records(records, schema, null_value), "overwrite"
        )
        bad_records = bad_records_table.read()
        if num_rejected := bad_records.agg(F.count_distinct("file_name")).first()[0]:
            _log.warning(
                "%s: rejected %d file(s) for the records in %s",
                table_name,
                num_rejected,
                bad_records_table,
            )
        table.write(
            parse_valid_files(records, bad_records, schema, null_value).drop(
                "file_name"
            ),
            mode,
        )
    return table.read()


def load_valid_records(
    warehouse: Warehouse,
    table_name: str,
    records: DataFrame,
    schema: StructType,
    null_value: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Write valid records to ``table_name``, quarantine the rest, and return the table."""
    table = warehouse[table_name]
    bad_records_table = get_bad_records_table(warehouse, table_name)
    if table.should_write(mode):
        bad_records_table.write(
            find_bad_records(records, schema, null_value), "overwrite"
        )
        table.write(
            parse_valid_records(records, schema, null_value).drop("file_name"), mode
        )
    return table.read()

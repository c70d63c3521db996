"""Ingest ball-by-ball CSV files as they arrive, loading each atomically and exactly once.

Valid files are appended to ``deliveries``. Every file gets a row in ``load_log``, and the bad
records of rejected files are written to ``deliveries_bad_records``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creasebook.functions.metrics import sum_or_zero
from creasebook.plans.derived_tables import align_to_stored_schema
from creasebook.plans.loading import get_bad_records_table
from creasebook.schemas import DELIVERIES_SCHEMA
from creasebook.sources.csv_files import read_lines, assemble_records
from creasebook.sources.csv_records import (
    find_bad_records,
    is_data_record,
    parse_valid_files,
)
from creasebook.sources.files import build_file_stream_reader
from creasebook.sources.scratch import cached
from creasebook.sources.warehouse import MATCH_PARTITIONING, MicroBatch, Warehouse
from creasebook.streaming.runner import start
from creasebook.table_names import DELIVERIES

LOAD_LOG = "load_log"


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    null_value: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest CSV files as they are moved into ``folder``."""
    reader = build_file_stream_reader(warehouse.spark, files_per_batch)

    def process_batch(lines: DataFrame, batch: MicroBatch) -> None:
        _load_batch(
            warehouse,
            assemble_records(lines, DELIVERIES_SCHEMA, null_value),
            batch,
            null_value,
        )

    return start(
        read_lines(reader, folder), warehouse, LOAD_LOG, process_batch, interval
    )


def ingest_records(
    records: DataFrame,
    warehouse: Warehouse,
    null_value: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of CSV records. All records of a file must arrive in the same micro-batch."""

    def process_batch(batch_records: DataFrame, batch: MicroBatch) -> None:
        _load_batch(warehouse, batch_records, batch, null_value)

    return start(records, warehouse, LOAD_LOG, process_batch, interval)


def _load_batch(
    warehouse: Warehouse, records: DataFrame, batch: MicroBatch, null_value: str | None
) -> None:
    with (
        cached(find_bad_records(records, DELIVERIES_SCHEMA, null_value)) as bad_records,
        cached(
            parse_valid_files(records, bad_records, DELIVERIES_SCHEMA, null_value)
        ) as valid_rows,
    ):
        get_bad_records_table(warehouse, DELIVERIES).append(bad_records, batch=batch)
        deliveries = align_to_stored_schema(warehouse, valid_rows.drop("file_name"))
        warehouse[DELIVERIES].append(deliveries, MATCH_PARTITIONING, batch)
        warehouse[LOAD_LOG].append(_build_load_log(records, valid_rows), batch=batch)


def _build_load_log(records: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Build one log row per file. Files load atomically, so the row counts determine the status."""
    record_counts = records.groupBy("file_name").agg(
        F.count_if(is_data_record()).alias("records")
    )
    loaded_totals = loaded_rows.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        sum_or_zero("total_runs").alias("loaded_runs"),
    )
    status = F.when(F.col("loaded_rows") == F.col("records"), "loaded").otherwise(
        "rejected"
    )
    return (
        record_counts.join(loaded_totals, "file_name", "left")
        .fillna(0)
        .select(
            "file_name", status.alias("status"), "records", "loaded_rows", "loaded_runs"
        )
    )

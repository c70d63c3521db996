"""Read match and delivery CSV files as splittable text, with support for multiline quoted fields.

A regular file (a header followed by one valid record per line) goes straight to type casting. Only
irregular files get line numbers, which are needed to report bad records and reassemble multiline
records. Quotes and field counts are validated on individual lines first, so a stray quote never
causes lines to be collected, and a valid record may span any number of lines.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creasebook.functions.csv_fields import (
    has_unbalanced_quotes,
    has_valid_quotes,
    split_raw_fields,
)
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import with_running_maxima, with_running_sums
from creasebook.schemas import CSV_RECORDS_SCHEMA, DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.csv_records import (
    find_bad_records,
    is_valid_record,
    parse_valid_records,
)
from creasebook.sources.scratch import materialize

# A span runs from one line with an odd number of quotes to the next such line.
_SPAN_KEY = ["file_name", "span"]


class BadCsvError(ValueError):
    """Raised when a CSV file contains a record that cannot be loaded."""


def read_matches(
    spark: SparkSession, path: str, null_value: str | None = None
) -> DataFrame:
    """Read typed matches from the CSV files at ``path``; raise ``BadCsvError`` on any bad record."""
    return _read_fail_fast(spark, path, MATCHES_SCHEMA, null_value)


def read_deliveries(
    spark: SparkSession, path: str, null_value: str | None = None
) -> DataFrame:
    """Read typed deliveries from the CSV files at ``path``; raise ``BadCsvError`` on any bad record."""
    return _read_fail_fast(spark, path, DELIVERIES_SCHEMA, null_value)


def _read_fail_fast(
    spark: SparkSession, path: str, schema: StructType, null_value: str | None
) -> DataFrame:
    records = read_records(spark, path, schema, null_value)
    first_bad = (
        find_bad_records(records, schema, null_value)
        .orderBy("file_name", "record_no")
        .first()
    )
    if first_bad:
        column_suffix = (
            f" in column {first_bad.column_name}" if first_bad.column_name else ""
        )
        raise BadCsvError(
            f"{first_bad.file_name}, line {first_bad.record_no}: {first_bad.reason}{column_suffix}"
        )
    return parse_valid_records(records, schema, null_value).drop("file_name")


def read_records(
    spark: SparkSession, path: str, schema: StructType, null_value: str | None = None
) -> DataFrame:
    """Read the CSV files at ``path`` as raw records; see ``assemble_records``."""
    return assemble_records(read_lines(spark.read, path), schema, null_value)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the byte offset of its input ``split``."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def assemble_records(
    lines: DataFrame, schema: StructType, null_value: str | None = None
) -> DataFrame:
    """Assemble the output of ``read_lines`` into records with ``schemas.CSV_RECORDS_SCHEMA``.

    Each record is numbered by its starting line, except in regular files, where all records are
    valid and the number is null. A line with a stray quote remains a separate record.
    """
    indexed_lines = lines.withColumn("row_id", F.monotonically_increasing_id())
    is_valid = is_valid_record(
        _strip_carriage_return(F.col("line")), schema, null_value
    )
    position = F.when(F.col("split") == 0, F.col("row_id")).otherwise(2**63 - 1)
    only_header_fails = F.max(F.when(~is_valid, position)).eqNullSafe(
        F.min(position)
    ) & F.bool_or(is_valid)
    files = indexed_lines.groupBy("file_name").agg(
        only_header_fails.alias("is_regular")
    )
    irregular_files = materialize(
        files.filter("NOT is_regular").select("file_name"), "irregular-files"
    )

    regular_lines = join_lookup(
        lines, irregular_files, ["file_name"], "left_anti"
    ).filter(is_valid)
    records = regular_lines.select("file_name", F.lit(None).cast("long"), "line")
    if not irregular_files.isEmpty():
        irregular_lines = join_lookup(
            indexed_lines, irregular_files, ["file_name"], "left_semi"
        )
        records = records.union(_build_numbered_records(irregular_lines, len(schema)))
    trimmed = records.withColumn("line", _strip_carriage_return(F.col("line")))
    return trimmed.toDF(*CSV_RECORDS_SCHEMA.names)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _build_numbered_records(lines: DataFrame, n_fields: int) -> DataFrame:
    counters = {"line_no": F.lit(1), "span": F.col("is_odd").cast("int")}
    flagged = lines.withColumn("is_odd", has_unbalanced_quotes(F.col("line")))
    counted = with_running_sums(flagged, ["file_name"], ["split", "row_id"], counters)
    numbered = materialize(counted.drop("split", "row_id"), "csv-lines")

    span_parts = _explode_span_parts(numbered)
    valid_spans = materialize(_select_valid_spans(span_parts, n_fields), "csv-spans")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_records = (
        join_lookup(span_parts, valid_spans, _SPAN_KEY, "left_semi")
        .groupBy(*_SPAN_KEY)
        .agg(F.min("line_no"), F.array_join(sorted_lines["line"], "\n"))
    )
    span_ends = valid_spans.select(
        "file_name", (F.col("span") + 1).alias("span"), F.lit(True).alias("is_odd")
    )
    single_lines = join_lookup(
        join_lookup(numbered, valid_spans, _SPAN_KEY, "left_anti"),
        span_ends,
        span_ends.columns,
        "left_anti",
    )
    return single_lines.select("file_name", "line_no", "line").union(
        multiline_records.drop("span")
    )


def _explode_span_parts(numbered_lines: DataFrame) -> DataFrame:
    """Return one row per line and span it belongs to.

    ``completed`` is the line padded with the opening or closing quotes found on other lines of the
    span, so that it can be validated independently.
    """
    line = F.col("line")
    span = F.col("span")
    quote = F.lit('"')

    def build_part(span_id: Column, *fragments: Column) -> Column:
        return F.struct(span_id.alias("span"), F.concat(*fragments).alias("completed"))

    opening = build_part(span, line, quote)
    closing = build_part(span - 1, quote, _strip_carriage_return(line))
    interior = F.array(build_part(span, quote, line, quote))
    parts = F.when(F.col("is_odd"), F.array(opening, closing)).otherwise(interior)
    return numbered_lines.select(
        "file_name", "line_no", "line", "is_odd", F.inline(parts)
    )


def _select_valid_spans(span_parts: DataFrame, n_fields: int) -> DataFrame:
    """Return the spans that are well-formed records. If two share a line, keep the earlier one."""
    completed = F.col("completed")
    n_separators = F.sum(F.size(split_raw_fields(completed)) - 1)
    is_closed = (F.count_if("is_odd") == 2) & F.bool_and(has_valid_quotes(completed))
    checked = span_parts.groupBy(*_SPAN_KEY).agg(
        (is_closed & (n_separators == n_fields - 1)).alias("passes")
    )
    last_failure = {"last_failure": F.when(F.col("passes"), 0).otherwise(F.col("span"))}
    with_last_failure = with_running_maxima(
        checked, ["file_name"], ["span"], last_failure
    )
    return with_last_failure.filter("(span - last_failure) % 2 = 1").select(*_SPAN_KEY)

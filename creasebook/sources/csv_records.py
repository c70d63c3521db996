"""Validate CSV records and cast them to a schema.

``records`` has the columns of ``schemas.CSV_RECORDS_SCHEMA``. It is either a landing table or the
output of ``sources.csv_files.read_records``. Record 1 of each file is the header and is skipped
regardless of its content; fields map to the schema by position. A record with a null number has
already been validated.

Records are validated independently, so a single large file parallelizes like any other input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from creasebook.functions import csv_fields
from creasebook.operators.joins import join_lookup


def is_data_record() -> Column:
    """Return true for every record except the header."""
    return ~F.col("record_no").eqNullSafe(1)


def is_valid_record(
    text: Column, schema: StructType, null_value: str | None = None
) -> Column:
    """Return true for a loadable record. Only the few that fail fast validation are fully parsed."""
    parsed = F.array(csv_fields.parse_fields(text, null_value))
    has_no_errors = F.exists(
        parsed, lambda fields: _fault(text, fields, schema).isNull()
    )
    return csv_fields.passes_fast_validation(text, schema) | has_no_errors


def find_bad_records(
    records: DataFrame, schema: StructType, null_value: str | None = None
) -> DataFrame:
    """Return the records that cannot be loaded, each with the first ``reason`` that applies.

    The reasons are 'bad_quote', 'field_count' and 'bad_value'. For 'bad_value', ``column_name`` is
    the leftmost invalid column.
    """
    text = F.col("record_text")
    candidates = records.filter(
        (F.col("record_no") != 1) & ~csv_fields.passes_fast_validation(text, schema)
    )
    return (
        _split_fields(candidates, null_value)
        .withColumn("_fault", _fault(text, F.col("_fields"), schema))
        .filter(F.col("_fault").isNotNull())
        .select(*records.columns, "_fault.*")
    )


def parse_valid_records(
    records: DataFrame, schema: StructType, null_value: str | None = None
) -> DataFrame:
    """Return typed rows, with ``file_name``, for data records not flagged by ``find_bad_records``."""
    is_valid = F.col("record_no").isNull() | is_valid_record(
        F.col("record_text"), schema, null_value
    )
    return _cast_fields(_split_fields(records.filter(is_valid), null_value), schema)


def parse_valid_files(
    records: DataFrame,
    bad_records: DataFrame,
    schema: StructType,
    null_value: str | None = None,
) -> DataFrame:
    """Return typed rows, with ``file_name``, from the files that have no ``bad_records``."""
    accepted = join_lookup(
        records, bad_records.select("file_name").distinct(), ["file_name"], "left_anti"
    )
    return _cast_fields(_split_fields(accepted, null_value), schema)


def _split_fields(records: DataFrame, null_value: str | None) -> DataFrame:
    """Drop headers and split each record into a ``_fields`` array of strings.

    ``explode`` acts as a barrier to predicate pushdown. With a plain column, the split would be
    inlined into the filter and re-evaluated for every field that it checks.
    """
    fields = csv_fields.parse_fields(F.col("record_text"), null_value)
    return records.filter(is_data_record()).withColumn(
        "_fields", F.explode(F.array(fields))
    )


def _fault(text: Column, fields: Column, schema: StructType) -> Column:
    """Return the first validation error as a ``reason``/``column_name`` struct, or null if valid."""

    def build_error(reason: str, field_name: str | None = None) -> Column:
        column_name = F.lit(field_name).cast("string")
        return F.struct(F.lit(reason).alias("reason"), column_name.alias("column_name"))

    first_error = F.when(~csv_fields.has_valid_quotes(text), build_error("bad_quote"))
    first_error = first_error.when(
        F.size(fields) != len(schema), build_error("field_count")
    )
    for position, field in enumerate(schema):
        if field.dataType != StringType():
            is_invalid = csv_fields.is_invalid_value(
                F.get(fields, position), field.dataType
            )
            first_error = first_error.when(
                is_invalid, build_error("bad_value", field.name)
            )
    return first_error


def _cast_fields(split_records: DataFrame, schema: StructType) -> DataFrame:
    typed_columns = (
        F.get("_fields", position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    )
    return split_records.select("file_name", *typed_columns)

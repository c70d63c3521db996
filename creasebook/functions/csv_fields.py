"""Column expressions that parse and validate the strict CSV dialect of the match and delivery files.

Fields are separated by commas and may be double-quoted. Inside quotes, a doubled quote is an escaped
quote, and commas and line breaks are literal. An unquoted empty field is null and a quoted one is an
empty string.

Spark's built-in CSV reader is too permissive for an all-or-nothing load: it accepts stray and
unclosed quotes, and it validates only the columns that a query reads.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# The quantifiers are possessive, so a field of any length is matched without backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_TYPE_PATTERNS = {
    IntegerType(): " *[+-]?[0-9]+ *",
    LongType(): " *[+-]?[0-9]+ *",
    DateType(): "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Common formats that are always in range: integers too short to overflow, and dates up to the 28th.
_FAST_PATH_TYPE_PATTERNS = {
    IntegerType(): "[0-9]{1,9}+",
    LongType(): "[0-9]{1,18}+",
    DateType(): "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def has_valid_quotes(record: Column) -> Column:
    """Return false for a record with an unclosed quote or a stray quote inside a field."""
    return ~record.contains('"') | record.rlike(_RECORD_PATTERN)


def has_unbalanced_quotes(line: Column) -> Column:
    """Return true for a line that leaves a quote open, or closes one from an earlier line."""
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    return quote_count % 2 == 1


def split_raw_fields(record: Column) -> Column:
    """Split a correctly quoted record into raw fields, preserving the quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def parse_fields(record: Column, null_value: str | None = None) -> Column:
    """Parse a correctly quoted record into strings; ``null_value``, quoted or not, becomes null."""
    null_tokens = [""]
    if null_value is not None:
        null_tokens += [null_value, '"' + null_value.replace('"', '""') + '"']

    def parse_field(raw: Column) -> Column:
        unquoted = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(raw.isin(null_tokens), None)
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw)
        )

    return F.transform(split_raw_fields(record), parse_field)


def is_invalid_value(value: Column, data_type: DataType) -> Column:
    """Return true for a malformed or out-of-range integer or date; null is always valid."""
    is_malformed = ~value.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return value.isNotNull() & (is_malformed | value.try_cast(data_type).isNull())


def passes_fast_validation(record: Column, schema: StructType) -> Column:
    """Validate a record with a single regex match, without splitting it into fields.

    Accepts nearly all valid records and never accepts an invalid one.
    """

    def get_field_pattern(data_type: DataType) -> str:
        if data_type == StringType():
            return _FIELD_PATTERN
        return '(?>{0}|"{0}"|)'.format(_FAST_PATH_TYPE_PATTERNS[data_type])

    return record.rlike(
        r"\A"
        + ",".join(get_field_pattern(column.dataType) for column in schema)
        + r"\z"
    )

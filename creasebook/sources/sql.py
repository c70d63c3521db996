"""DuckDB subqueries that parse the same CSV dialect, for the ``sql`` modules of the loading jobs."""

from pyspark.sql.types import StructType

from creasebook.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    "int": " *[+-]?[0-9]+ *",
    "bigint": " *[+-]?[0-9]+ *",
    "date": r"\d{4}-\d\d-\d\d",
}


def build_parse_sql(
    table: str, schema: StructType, null_value: str | None = None
) -> str:
    """Build a subquery that parses each data record of ``table``.

    It returns the typed columns, plus ``reason`` and ``column_name`` for any validation error.
    """
    null_literal = "NULL" if null_value is None else f"'{null_value}'"
    columns = [
        (f"texts[{i}]", f.name, f.dataType.simpleString())
        for i, f in enumerate(schema, 1)
    ]
    casts = ", ".join(
        f'try_cast({text} AS {sql_type}) AS "{name}"'
        for text, name, sql_type in columns
    )
    bad_value_cases = " ".join(
        f"""WHEN {text} IS NOT NULL AND ("{name}" IS NULL OR "{name}"::VARCHAR LIKE '%BC%'
            OR NOT regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}')) THEN '{name}'"""
        for text, name, sql_type in columns
        if sql_type in _TYPE_PATTERNS
    )
    return f"""(
    SELECT file_name, record_no, {casts},
        CASE WHEN malformed IS NOT NULL THEN NULL {bad_value_cases} END AS column_name,
        if(column_name IS NULL, malformed, 'bad_value') AS reason
    FROM (
        SELECT *, CASE
            WHEN NOT regexp_full_match(record_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN 'bad_quote'
            WHEN len(texts) <> {len(schema)} THEN 'field_count' END AS malformed
        FROM (
            SELECT *, [
                nullif(
                    if(raw[1] = '"', replace(raw[2:-2], '""', '"'), nullif(raw, '')), {null_literal})
                FOR raw IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)] AS texts
            FROM {table} WHERE record_no <> 1)))"""


def format_column_list(schema: StructType) -> str:
    return ", ".join(f'"{name}"' for name in schema.names)


PARSED_MATCHES = build_parse_sql("match_csv", MATCHES_SCHEMA)
PARSED_DELIVERIES = build_parse_sql("delivery_csv", DELIVERIES_SCHEMA)

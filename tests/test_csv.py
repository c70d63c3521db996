"""Tests for CSV parsing, file loading and exports. The malformed records are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creasebook.plans.loading import get_bad_records_table, load_files
from creasebook.schemas import MATCHES_SCHEMA
from creasebook.sources import csv_files
from creasebook.sources.csv_export import export_csv, read_export
from creasebook.sources.csv_records import find_bad_records, parse_valid_records
from tests.brute_force import parse_csv_fields
from tests.builders import (
    format_csv_line,
    make_csv_records,
    make_df,
    make_full_match_deliveries,
    make_table_df,
    write_csv_files,
)
from tests.comparison import assert_rows_equal

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "NA",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        "\\N",
        "#x",
        "Bé\U0001d406",
    ),
    *("a\nb", "a\r\nb", "a\rb", "\n", "a\r", '"\n"\n\n",', "long, " * 5000),
]

NUMBERED_TEXT_SCHEMA = StructType().add("n", "integer").add("text", "string")


def split_valid_and_bad_records(spark, lines, ddl, null_value=None):
    records_df = make_table_df(spark, "match_csv", make_csv_records("f", lines))
    schema = StructType.fromDDL(ddl)
    bad_df = find_bad_records(records_df, schema, null_value).select(
        "record_text", "reason", "column_name"
    )
    return parse_valid_records(records_df, schema, null_value).drop("file_name"), bad_df


def test_parsing_matches_reference_parser_for_all_short_records(spark):
    lines = ["".join(chars) for n in range(8) for chars in product('a,"\n', repeat=n)]
    valid_df, bad_df = split_valid_and_bad_records(spark, lines, "a string, b string")
    fields_by_line = {line: parse_csv_fields(line) for line in lines}
    assert_rows_equal(
        valid_df,
        [
            tuple(fields)
            for fields in fields_by_line.values()
            if fields and len(fields) == 2
        ],
    )
    expected_errors = [
        (line, "field_count" if fields else "bad_quote", None)
        for line, fields in fields_by_line.items()
        if not fields or len(fields) != 2
    ]
    assert_rows_equal(bad_df, expected_errors)


def test_type_validation_at_boundary_values(spark):
    valid_cases = {
        " +007 ,-9223372036854775808,2020-02-29": (7, -(2**63), date(2020, 2, 29)),
        '"2147483647","00000000000000000000001","0001-01-01"': (
            2**31 - 1,
            1,
            date(1, 1, 1),
        ),
        ",,": (None, None, None),
    }
    invalid_ints = [
        "2147483648",
        "1.0",
        "1e2",
        "NA",
        '""',
        " ",
        "+",
        "1 1",
        "\t1",
        '"1\n"',
        "１",
        "0x1",
    ]
    invalid_dates = [
        "2019-02-29",
        "2020-13-01",
        "2020-1-1",
        "0000-01-01",
        " 2020-01-01",
        "2020-01-01T",
    ]
    invalid_cases = [(f"{text},1,", "small") for text in invalid_ints] + [
        (f",,{d}", "day") for d in invalid_dates
    ]
    invalid_cases += [("1,9223372036854775808,never", "big")]
    valid_df, bad_df = split_valid_and_bad_records(
        spark, [*valid_cases, *dict(invalid_cases)], "small int, big bigint, day date"
    )
    assert_rows_equal(valid_df, list(valid_cases.values()))
    assert_rows_equal(
        bad_df, [(line, "bad_value", column) for line, column in invalid_cases]
    )


def test_null_value_requires_exact_match_quoted_or_unquoted(spark):
    lines = ['NA,"NA"', '"NA",na', "1, NA", " NA,x"]
    valid_df, bad_df = split_valid_and_bad_records(
        spark, lines, "n int, text string", "NA"
    )
    assert_rows_equal(valid_df, [(None, None), (None, "na"), (1, " NA")])
    assert_rows_equal(bad_df, [(" NA,x", "bad_value", "n")])


def test_many_escaped_quotes_do_not_cause_stack_overflow(spark):
    valid_df, _ = split_valid_and_bad_records(
        spark, ['"' + 'a""' * 100_000 + '"'], "text string"
    )
    assert valid_df.first().text == 'a"' * 100_000


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_files_with_quoted_line_breaks_are_read_in_splits(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    rows = [
        {"match_id": match_id, "match_venue": text, "umpire2": text}
        for match_id, text in enumerate(EDGE_CASE_TEXTS[:-1] * 20)
    ]
    lines = [format_csv_line("league_matches", row) for row in rows]
    records = make_csv_records("big one.csv", lines[5:]) + make_csv_records(
        "small.csv", lines[:5]
    )
    folder = write_csv_files(tmp_path / "in", records, line_end)

    assert (
        csv_files.read_lines(spark.read, folder)
        .agg(F.count_distinct("split"))
        .first()[0]
        > 5
    )
    expected = [tuple(map(row.get, MATCHES_SCHEMA.names)) for row in rows]
    assert_rows_equal(csv_files.read_matches(spark, folder), expected)


def test_unbalanced_quote_does_not_consume_other_lines(spark, tmp_path):
    lines = [
        "head",
        '1,"two',
        'lines"',
        '2,"open',
        "3,fine",
        '4,str"ay',
        '5,"too',
        'many",fields',
    ]
    lines.append('6,"never closed')
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records_df = csv_files.read_records(spark, str(tmp_path), NUMBERED_TEXT_SCHEMA)
    expected = [(1, "head"), (2, '1,"two\nlines"'), *enumerate(lines[3:], 4)]
    assert_rows_equal(records_df.drop("file_name"), expected)


def test_large_multiline_field_loads_without_truncation(spark, tmp_path, warehouse):
    venues = ["Oval"] * 25 + ["a line, with a comma\n" * 50_000] + ["Oval"] * 25
    lines = [
        format_csv_line("league_matches", {"match_venue": venue}) for venue in venues
    ]
    folder = write_csv_files(tmp_path / "in", make_csv_records("a.csv", lines))
    loaded_df = load_files(warehouse, "league_matches", folder)
    assert_rows_equal(loaded_df.select("match_venue"), [(venue,) for venue in venues])


def test_large_file_with_stray_quotes_is_rejected_and_only_bad_records_are_quarantined(
    spark, tmp_path, warehouse, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    lines = [
        format_csv_line("deliveries", {"match_id": 1, "batsman": "A", "bowler": "B"})
    ] * 60_000
    lines[7], lines[59_000] = lines[0].replace("A", '"A'), lines[0].replace("B", 'B"')
    records = make_csv_records("large.csv", lines) + make_csv_records(
        "sound.csv", lines[:3]
    )
    folder = write_csv_files(tmp_path / "in", records)
    assert load_files(warehouse, "deliveries", folder).count() == 3
    bad_df = get_bad_records_table(warehouse, "deliveries").read()
    expected = [(index + 2, lines[index], "bad_quote") for index in (7, 59_000)]
    assert_rows_equal(bad_df.select("record_no", "record_text", "reason"), expected)


def test_regular_files_are_not_copied_and_header_is_always_skipped(spark, tmp_path):
    def read_valid_records():
        records_df = csv_files.read_records(spark, str(tmp_path), NUMBERED_TEXT_SCHEMA)
        return parse_valid_records(records_df, NUMBERED_TEXT_SCHEMA).drop("file_name")

    (tmp_path / "regular.csv").write_bytes(b'n,text\r\n 1,a\r\n2,"b,c"\r\n')
    valid_df = read_valid_records()
    assert not any("csv-lines" in file for file in valid_df.inputFiles())
    assert_rows_equal(valid_df, [(1, "a"), (2, "b,c")])
    (tmp_path / "header like data.csv").write_text("3,d\n3,d\n")
    assert_rows_equal(read_valid_records(), [(1, "a"), (2, "b,c"), (3, "d")])


def test_multiline_records_are_preserved_after_unbalanced_quotes(spark, tmp_path):
    texts = [
        '1,"open',
        '2,"a\nb"',
        '3,str"ay',
        '4,"c\n\nd"',
        '5,"\n"',
        '6,stray"',
        '7,"e\nf"',
    ]
    folder = write_csv_files(tmp_path, make_csv_records("a.csv", texts))
    records_df = csv_files.read_records(spark, folder, NUMBERED_TEXT_SCHEMA).filter(
        "record_no > 1"
    )
    assert_rows_equal(records_df.select("record_text"), [(text,) for text in texts])


def test_strict_read_reports_first_bad_record(spark, tmp_path):
    lines = [
        format_csv_line("deliveries", {"match_id": 1, "over": over})
        for over in (3, "NA")
    ]
    folder = write_csv_files(tmp_path, make_csv_records("balls.csv", lines))
    with pytest.raises(
        csv_files.BadCsvError, match="balls.csv, line 3: bad_value in column over"
    ):
        csv_files.read_deliveries(spark, folder)
    assert_rows_equal(
        csv_files.read_deliveries(spark, folder, "NA").select("over"), [(3,), (None,)]
    )


def test_export_round_trips_and_is_never_overwritten(spark, tmp_path):
    rows = [(text, 1 / (index + 3)) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [("name", None), (None, None)]
    df = make_df(spark, rows, "name string, rate double")
    folder = str(tmp_path / "export")
    export_csv(df, folder)
    assert {
        tuple(row) for row in read_export(spark, folder, df.schema).collect()
    } == set(rows)
    assert all(
        f.read_text().startswith("name,rate\n") for f in tmp_path.glob("export/*.csv")
    )
    with pytest.raises(FileExistsError):
        export_csv(df, folder)


def test_compressed_export_is_smaller_and_round_trips(spark, tmp_path, warehouse):
    deliveries_df = make_full_match_deliveries(spark, 10).union(
        make_full_match_deliveries(spark, 1).replace("Brook", 'a,"b"\nc')
    )
    for compression in "none", "lz4":
        export_csv(deliveries_df, str(tmp_path / compression), compression)
    uncompressed_bytes, compressed_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{codec}/part-*"))
        for codec in ("none", "lz4")
    )
    assert compressed_bytes < uncompressed_bytes / 3
    loaded_df = load_files(warehouse, "deliveries", str(tmp_path / "lz4"))
    assert_rows_equal(loaded_df, [tuple(row) for row in deliveries_df.collect()])

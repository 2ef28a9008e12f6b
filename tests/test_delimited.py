"""Splitting and judging delimited lines. The corrupted lines are made up for the tests."""

from datetime import date
from decimal import Decimal
from itertools import product

from filmstar.schemas import FEED_SCHEMAS, GENRES, MOVIES, PERSONS, RATINGS, FileFormat
from filmstar.sources.delimited import parse_lines, split_lines
from filmstar.sources.stage import write_stage, read_stage
from tests.support import create_df, collect_rows


def as_lines(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def parse_test_lines(spark, table, lines) -> dict:
    """Map each line to its rejection reason, or to its typed values if it is valid."""
    parsed = collect_rows(parse_lines(as_lines(spark, lines), table))
    return {line: reason or tuple(values) for line, *values, reason in parsed}


def compute_expected_fields(line: str) -> list | None:
    fields = []
    while True:
        if line.startswith('"'):
            value, line = "", line[1:]
            while line.startswith('""') or not line.startswith('"'):
                if not line:
                    return None
                value = value + line[0]
                line = line[2 if line[0] == '"' else 1 :]
            trailing_text, delimiter, line = line[1:].partition(";")
            if trailing_text:
                return None
            fields.append(value)
        else:
            value, delimiter, line = line.partition(";")
            fields.append(value or None)
        if not delimiter:
            return fields


def test_split_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a;"', repeat=length)
    ]
    field_names = [f"f{position}" for position in range(8)]
    split_df = split_lines(as_lines(spark, lines), field_names, FileFormat())
    for line, n_fields, *fields in collect_rows(split_df):
        assert (
            None if n_fields is None else fields[:n_fields]
        ) == compute_expected_fields(line), line


def test_splits_lines_with_custom_dialect(spark):
    lines_df = create_df(spark, [("'a|b''c'|-|;",)], "line string")
    split_df = split_lines(
        lines_df, ["x", "y", "z"], FileFormat("|", "'", ("-",))
    ).drop("line")
    assert collect_rows(split_df) == [(3, "a|b'c", None, ";")]


def test_parses_and_validates_numbers(spark):
    expected = {
        "m;7.25;+007;-7.25": ("m", Decimal("7.3"), 7, Decimal("-7.3")),
        f'm;"99.94";{-(2**63)};7.24{"9" * 60}': (
            "m",
            Decimal("99.9"),
            -(2**63),
            Decimal("7.2"),
        ),
    }
    for rating in ("99.95", "7.", ".5", "7,5", "1e1", " 7", "7\n", '""', "NaN", "٧"):
        expected[f"m;{rating};1;1"] = "number"
    for votes in (2**63, "1.0", "1 ", "0x1", "+", "NULL"):
        expected[f"m;1;{votes};1"] = "number"
    assert parse_test_lines(spark, RATINGS, expected) == expected


def test_dates_lengths_and_rejection_reason_precedence(spark):
    expected = {
        f"p;{'😀' * 48};;2020-02-29;NULL": (
            "p",
            "😀" * 48,
            None,
            date(2020, 2, 29),
            "NULL",
        ),
        '"";"";"\\N";\\N;""': ("", "", None, None, ""),
        'p;"x': "quoting",
        "": "field_count",
        f";{'x' * 49};a;b;": "required",
        f"p;{'x' * 49};a;b;": "length",
        "p;x;a;b;": "number",
    }
    for date_str in (
        "2019",
        "2019-02-30",
        "2019-2-3",
        "2019-02-03 ",
        "2019-02-03T00",
        "0000-01-01",
    ):
        expected[f"p;x;;{date_str};"] = "date"
    assert parse_test_lines(spark, PERSONS, expected) == expected


def test_null_keyword_is_parsed_as_null_only_in_movie_files(spark):
    line = 'm;Null;1;2001-01-01;1;NULL;null;"NULL";\\N'
    assert parse_test_lines(spark, MOVIES, [line])[line] == (
        "m",
        "Null",
        1,
        date(2001, 1, 1),
        1,
        *[None] * 4,
    )
    assert parse_test_lines(spark, GENRES, ["m;NULL"]) == {"m;NULL": ("NULL", "m")}


def test_long_quoted_field_is_not_truncated(spark):
    line = 'p;x;;;"' + 'a;""' * 200_000 + '"'
    assert parse_test_lines(spark, PERSONS, [line])[line][-1] == 'a;"' * 200_000


def test_staged_lines_round_trip_unchanged(spark, tmp_path):
    lines = ["\ufeffm;a", 'm;"a\nb"', "", "m;a\r", " \x00 ", ""]
    rows = [
        (line_id, date(2025, 1, 1), "genree.csv", line)
        for line_id, line in enumerate(lines)
    ]
    write_stage(create_df(spark, rows, FEED_SCHEMAS["stage_lines"]), str(tmp_path))
    assert collect_rows(read_stage(spark, str(tmp_path))) == [row[1:] for row in rows]

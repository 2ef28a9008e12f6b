"""Test band boundaries, date and time dimension attributes, exact rounding and list parsing."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstar.functions import bands, temporal, text
from filmstar.functions.arithmetic import rounded_mean, rounded_ratio
from tests.support import create_df, collect_rows

BIGINTS = st.integers(-(2**63), 2**63 - 1)
COUNTS = st.integers(1, 2**63 - 1)


def evaluate_column(spark, values, dtype, column) -> dict:
    return dict(
        collect_rows(
            create_df(spark, [(v,) for v in values], f"x {dtype}").select("x", column)
        )
    )


@pytest.mark.parametrize(
    "function, kind, expected",
    [
        (
            bands.duration_score,
            "bigint",
            {"unknown": [None, -1], "short": [0, 30], "medium": [31, 90], "long": [91]},
        ),
        (
            bands.income_score,
            "bigint",
            {
                "unknown": [None, -1],
                "poor": [0, 500_000],
                "good": [500_001, 5_000_000],
                "great": [5_000_001, 3_000_000_000],
            },
        ),
        (
            bands.rating_score,
            "decimal(3,1)",
            {
                "unknown": [None, Decimal("-0.1"), Decimal("10.1")],
                "bad": [Decimal("0.0"), Decimal("2.5")],
                "average": [Decimal("2.6"), Decimal("5.0")],
                "good": [Decimal("5.1"), Decimal("7.5")],
                "great": [Decimal("7.6"), Decimal("10.0")],
            },
        ),
        (
            lambda birth_date: bands.age_category(birth_date, date(2025, 1, 1)),
            "date",
            {
                "unknown": [None],
                "young": [date(2030, 1, 1), date(1995, 1, 1)],
                "middle-aged": [date(1994, 12, 31), date(1960, 1, 1)],
                "senior": [date(1959, 12, 31)],
            },
        ),
    ],
)
def test_band_boundaries(spark, function, kind, expected):
    labels = {value: label for label, values in expected.items() for value in values}
    assert evaluate_column(spark, labels, kind, function("x")) == labels


def test_age_uses_current_date_by_default(spark):
    birth_date = date(2000, 12, 31)
    assert evaluate_column(spark, [birth_date], "date", temporal.age_in_years("x")) == {
        birth_date: date.today().year - 2000
    }


def test_date_dimension_columns(spark):
    dates = [date(2017, 1, 1), date(2018, 12, 31), date(2020, 2, 29)]
    dates_df = create_df(spark, [(day,) for day in dates], "x date")
    assert collect_rows(
        dates_df.select(*temporal.date_dimension_columns("x").values())
    ) == [
        (1, 1, 52, 1, 1, 2017, "Monday", "January"),
        (31, 2, 1, 12, 4, 2018, "Tuesday", "December"),
        (29, 7, 9, 2, 1, 2020, "Sunday", "February"),
    ]


def test_time_dimension_is_unaffected_by_dst_gap(cluster):
    timestamps_df = create_df(
        cluster, [(datetime(2025, 3, 9, h, 30),) for h in range(24)], "x timestamp_ntz"
    )
    time_df = timestamps_df.select(
        temporal.hour_start("x"), *temporal.time_dimension_columns("x").values()
    )
    assert collect_rows(time_df) == [
        (datetime(2025, 3, 9, h), h % 12 or 12, "AM" if h < 12 else "PM")
        for h in range(24)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(BIGINTS, COUNTS), min_size=50))
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, pairs):
    pairs += [
        (2525, 1000),
        (-2525, 1000),
        (49_999_999_999, 10**13),
        (2**63 - 2, 2**63 - 1),
    ]

    def compute_expected_ratio(total: int, count: int) -> Decimal:
        hundredths = int(abs(Fraction(total, count)) * 100 + Fraction(1, 2))
        return Decimal(hundredths if total > 0 else -hundredths) / 100

    ratios_df = create_df(spark, pairs, "total bigint, n bigint").select(
        rounded_ratio("total", "n")
    )
    assert collect_rows(ratios_df) == [
        (compute_expected_ratio(*pair),) for pair in pairs
    ]


def test_weighted_mean_skips_nulls_and_avoids_bigint_overflow(spark):
    rows = [
        ("a", 2**40, 2**62),
        ("a", 2**40 + 1, 2**62),
        ("a", None, 5),
        ("b", None, 1),
    ]
    values_df = create_df(spark, rows, "key string, x bigint, weight bigint")
    means_df = values_df.groupBy("key").agg(rounded_mean("x", "weight"))
    assert dict(collect_rows(means_df)) == {
        "a": Decimal(2**40) + Decimal("0.5"),
        "b": None,
    }


def test_split_comma_list_trims_and_deduplicates(spark):
    expected = {
        None: [],
        " , ": [],
        " a b ,c,, a b": ["a b", "c"],
        "\ta,A": ["\ta", "A"],
    }
    assert (
        evaluate_column(spark, expected, "string", text.split_comma_list("x"))
        == expected
    )


def test_normalised_text_keeps_tabs_and_unicode_form(spark):
    expected = {"  Éa   B ": "éa b", "É\t\tX": "é\t\tx"}
    assert (
        evaluate_column(spark, expected, "string", text.normalise_text("x")) == expected
    )

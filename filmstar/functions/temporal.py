"""Date and time attributes that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName, as_column

# Labels for weekday numbers 1 to 7. Day 1 is Sunday, so every label is off by one day;
# the date dimension is defined that way and existing reports rely on it.
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def date_literal(value: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone and legacy calendar shifts."""
    return F.expr(f"DATE '{value.isoformat()}'")


def resolve_run_date(as_of: date | None = None) -> Column:
    """Return ``as_of`` as a date column, defaulting to the current date."""
    return F.current_date() if as_of is None else date_literal(as_of)


def age_in_years(birth_date: ColumnOrName, as_of: date | None = None) -> Column:
    """Compute age as the difference in calendar years, ignoring month and day."""
    return (F.year(resolve_run_date(as_of)) - F.year(birth_date)).cast("bigint")


def calendar_year(date_col: ColumnOrName) -> Column:
    """Extract the calendar year as a bigint, the warehouse's standard integer type."""
    return F.year(date_col).cast("bigint")


def decade(date_col: ColumnOrName) -> Column:
    """Return the year rounded down to a multiple of ten."""
    return F.floor(F.year(date_col) / 10) * 10


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the date dimension's weekday label, which is off by one; see ``WEEKDAY_NAMES``."""
    return F.element_at(F.lit(WEEKDAY_NAMES), F.dayofweek(date_col))


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full month name, e.g. 'January'."""
    return F.date_format(date_col, "MMMM")


def date_dimension_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension columns, with ISO weeks and weekdays numbered from Sunday = 1."""
    return {
        "day": F.dayofmonth(date_col).cast("bigint"),
        "day_of_week": F.dayofweek(date_col).cast("bigint"),
        "week": F.weekofyear(date_col).cast("bigint"),
        "month": F.month(date_col).cast("bigint"),
        "quarter": F.quarter(date_col).cast("bigint"),
        "year": calendar_year(date_col),
        "day_of_week_name": weekday_name(date_col),
        "month_name": month_name(date_col),
    }


def hour_of_day(timestamp_col: ColumnOrName) -> Column:
    """Extract the hour (0 to 23), treating dates as midnight."""
    return F.hour(as_column(timestamp_col).cast("timestamp_ntz")).cast("bigint")


def hour_start(timestamp_col: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this preserves hours in DST gaps."""
    midnight = as_column(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=hour_of_day(timestamp_col))


def time_dimension_columns(timestamp_col: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns: the hour on the 12-hour clock, and 'AM' or 'PM'."""
    hour = hour_of_day(timestamp_col)
    return {
        "hour": (hour + 11) % 12 + 1,
        "ampm": F.when(hour < 12, "AM").otherwise("PM"),
    }

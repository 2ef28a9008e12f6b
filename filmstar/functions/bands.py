"""Labelled ranges for binning duration, income, age and rating in the star schema."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName, as_column
from filmstar.functions.temporal import age_in_years

UNKNOWN = "unknown"


class Band(NamedTuple):
    """A labelled range with inclusive bounds, optionally unbounded on one side."""

    label: str
    low: int | Decimal | None
    high: int | Decimal | None

    def holds(self, col: Column) -> Column:
        """Return whether ``col`` is within the band, or null for null input."""
        if self.low is None:
            return col <= self.high
        if self.high is None:
            return col >= self.low
        return col.between(self.low, self.high)


# Band limits: minutes, gross income, years of age and rating points.
DURATION_BANDS = (Band("short", 0, 30), Band("medium", 31, 90), Band("long", 91, None))
INCOME_BANDS = (
    Band("poor", 0, 500_000),
    Band("good", 500_001, 5_000_000),
    Band("great", 5_000_001, None),
)
AGE_BANDS = (
    Band("young", None, 30),
    Band("middle-aged", 31, 65),
    Band("senior", 66, None),
)
RATING_BANDS = (
    Band("bad", Decimal("0.0"), Decimal("2.5")),
    Band("average", Decimal("2.6"), Decimal("5.0")),
    Band("good", Decimal("5.1"), Decimal("7.5")),
    Band("great", Decimal("7.6"), Decimal("10.0")),
)


def assign_band(col: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing ``col``, or 'unknown' if none matches."""
    col = as_column(col)
    label = F.when(bands[0].holds(col), bands[0].label)
    for band in bands[1:]:
        label = label.when(band.holds(col), band.label)
    return label.otherwise(UNKNOWN)


def duration_score(minutes: ColumnOrName = "duration") -> Column:
    """Bin duration as 'short', 'medium' or 'long'; 'unknown' if negative or null."""
    return assign_band(minutes, DURATION_BANDS)


def income_score(income: ColumnOrName = "worldwide_gross_income") -> Column:
    """Bin income as 'poor', 'good' or 'great'; 'unknown' if negative or null."""
    return assign_band(income, INCOME_BANDS)


def rating_score(rating: ColumnOrName = "avg_rating") -> Column:
    """Bin rating as 'bad', 'average', 'good' or 'great'; 'unknown' if out of range or null."""
    return assign_band(rating, RATING_BANDS)


def age_category(birth_date: ColumnOrName, as_of: date | None = None) -> Column:
    """Bin age on ``as_of`` as 'young', 'middle-aged' or 'senior'; 'unknown' if no birth date."""
    return assign_band(age_in_years(birth_date, as_of), AGE_BANDS)


def is_valid_rating(rating: ColumnOrName = "avg_rating") -> Column:
    """Return whether the rating is between 0 and 10, inclusive."""
    return as_column(rating).between(RATING_BANDS[0].low, RATING_BANDS[-1].high)


def movie_band_columns() -> dict[str, Column]:
    """Return the band columns shared by all movie dimensions, for use with ``withColumns``."""
    return {"duration_score": duration_score(), "income_score": income_score()}

"""Parsing and normalisation of the catalogue's free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    items = F.split(F.trim(F.coalesce(text, F.lit(""))), " *, *")
    return F.array_distinct(F.array_remove(items, ""))


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces. No Unicode normalisation is applied."""
    return F.trim(F.regexp_replace(F.lower(text), " {2,}", " "))


def distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct lowercase words from text in any Unicode script."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )

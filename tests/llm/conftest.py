"""Small synthetic corpora shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import get_data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# The operators' intermediate and output column names, reused here with different types and values.
CONFLICTING_COLUMNS = "row id key draw bucket score length count position result verdict copies vector".split()

EDGE_CASE_DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog.", "en", "web"),
    (1, "The quick brown fox jumps over the lazy dog.", "en", "web"),
    (2, "THE QUICK\tbrown fox\r\njumps over the lazy dog.", "en", None),
    (3, None, "en", "web"),
    (4, "", None, "books"),
    (5, " \t\n\x0b\x0c\r", "de", "books"),
    (6, "12345 !!! 😀", None, None),
    (
        7,
        "Über allen Gipfeln ist Ruh, in allen Wipfeln spürest du kaum einen Hauch.",
        "de",
        "web",
    ),
    (-8, "the weather over there " * 12_000, "en", ""),
    (None, "a text without an id", "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` and a map column with a dot in its name."""
    extra_exprs = [
        f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_exprs, "map('a', 1) AS `odd.name`")


def read_dataset_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read the rows of a table in the supplied dataset without using Spark."""
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


@pytest.fixture
def odd_documents(cluster) -> DataFrame:
    return with_conflicting_columns(
        create_df(cluster, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)
    )


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return create_df(spark, [], DOCUMENTS_SCHEMA)

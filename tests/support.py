"""Helpers shared by the tests: building small tables and comparing results with DuckDB."""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT = pa.string()
_INTEGER = pa.int64()
_DATE = pa.date32()
_RATING = pa.decimal128(3, 1)
_MOMENT = pa.timestamp("us")
_MOVIE_COLUMNS = {
    "title": _TEXT,
    "yearr": _INTEGER,
    "date_published": _DATE,
    "duration": _INTEGER,
    "country": _TEXT,
    "worldwide_gross_income": _INTEGER,
    "languages": _TEXT,
    "production_company": _TEXT,
}
_MEASURE_COLUMNS = {
    "avg_rating": _RATING,
    "total_votes": _INTEGER,
    "median_rating": _RATING,
}
_CREDIT_COLUMNS = {"movie_id": _TEXT, "name_id": _TEXT, "category": _TEXT}
_CHANGE_TIMESTAMP_COLUMNS = {"changed_at": _MOMENT, "received_at": _MOMENT}

TABLE_SCHEMAS = {
    "movies": {"movie_id": _TEXT, **_MOVIE_COLUMNS},
    "persons": {
        "name_id": _TEXT,
        "name": _TEXT,
        "height": _INTEGER,
        "date_of_birth": _DATE,
        "known_for_movies": _TEXT,
    },
    "ratings": {"movie_id": _TEXT, **_MEASURE_COLUMNS},
    "genres": {"movie_id": _TEXT, "genre": _TEXT},
    "director_mapping": {"movie_id": _TEXT, "name_id": _TEXT},
    "role_mapping": _CREDIT_COLUMNS,
    "stage_lines": {
        "line_id": _INTEGER,
        "delivery": _DATE,
        "file_name": _TEXT,
        "line": _TEXT,
    },
    "line_corrections": {
        "correction_id": _INTEGER,
        "line_id": _INTEGER,
        "line": _TEXT,
        "corrected_at": _MOMENT,
        "received_at": _MOMENT,
    },
    "movie_changes": {
        "change_id": _INTEGER,
        "movie_id": _TEXT,
        "op": _TEXT,
        **_MOVIE_COLUMNS,
        **_CHANGE_TIMESTAMP_COLUMNS,
    },
    "credit_changes": {
        "change_id": _INTEGER,
        **_CREDIT_COLUMNS,
        "op": _TEXT,
        **_CHANGE_TIMESTAMP_COLUMNS,
    },
    "rating_updates": {
        "update_id": _INTEGER,
        "movie_id": _TEXT,
        **_MEASURE_COLUMNS,
        "rated_at": _MOMENT,
        "received_at": _MOMENT,
    },
}

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    """Return the ``TEST_DATA_DIR`` subdirectory for a scale factor: sf0.001, sf0.01 or sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.pop(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping_before(
    owner: type, method: str, when: Callable[..., bool]
) -> Iterator[None]:
    """Inject and expect a ``SimulatedCrash`` on the first ``method`` call that matches ``when``."""
    original = getattr(owner, method)

    def crash_on_match(self, *args, **kwargs):
        if when(*args):
            raise SimulatedCrash(method)
        return original(self, *args, **kwargs)

    with patch.object(owner, method, crash_on_match), pytest.raises(
        Exception, match=method
    ):
        yield


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so evaluating it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that ``action`` writes in a local session."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder) for folder in disk_manager.localDirsString()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    # Spark cleans up shuffle files it no longer needs, so poll them while the action runs.
    baseline, observed = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.3).not_done:
            observed |= get_file_sizes()
    future.result()
    return sum(
        size
        for file, size in (observed | get_file_sizes()).items()
        if file not in baseline
    )


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return left == right

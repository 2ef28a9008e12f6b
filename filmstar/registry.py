"""Look up the library's queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "filmstar.plans.queries",
    "filmstar.quality.queries",
    "filmstar.history.queries",
    "filmstar.analytics.queries",
    "filmstar.streaming.queries",
    "filmstar.network.queries",
    "filmstar.models.queries",
    "filmstar.steps.loading",
    "filmstar.steps.attributes",
    "filmstar.steps.relations",
)


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in map(import_module, _QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL of the same name from the query's package, or None if missing."""
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame

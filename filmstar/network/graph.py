"""Compact representations of the credit graph used by the jobs in this package."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys, skew_join
from filmstar.runtime import materialize, materialize_measured, run_concurrently

# A film with more credit rows than this has a large cast, which is never collected into one row.
LARGE_CAST_THRESHOLD = 1_000

_ID_ORDER = ("name_id",)


class PersonIndex:
    """Assigns each credited person an integer index in a given order.

    Jobs that scan every credit many times hash, compare and shuffle this surrogate key, ``person``,
    instead of the id. ``order`` may use name_id and n_rows, the person's row count in ``credits``.
    """

    def __init__(self, credits: DataFrame, order: Sequence[str] = _ID_ORDER):
        self.table, metrics = materialize_measured(
            credits.groupBy("name_id")
            .agg(F.count("*").alias("n_rows"))
            .orderBy(*order)
            .withColumn("person", F.monotonically_increasing_id()),
            count=F.count("*"),
            n_rows=F.expr("coalesce(sum(n_rows), 0)"),
            limit=F.expr("coalesce(max(person), 0) + 1"),
        )
        self.count: int = metrics["count"]
        self.n_credits: int = metrics["n_rows"]
        self._limit: int = metrics["limit"]
        self._fits_bigint = (self.n_credits + 1) * self._limit < 2**63

    def number(self, credits: DataFrame) -> DataFrame:
        """Replace name_id in ``credits`` with its index, returning (movie_id, n_rows, person)."""
        edges = credits.select("movie_id", "name_id")
        return skew_join(edges, self.table, "name_id").drop("name_id")

    def ids(
        self, index_column: str = "person", id_column: str = "name_id"
    ) -> DataFrame:
        """Return the index-to-id lookup table with the given column names."""
        return self.table.selectExpr(
            f"person AS {index_column}", f"name_id AS {id_column}"
        )

    def precedence(self, count_sql: str, person_sql: str) -> str:
        """Return SQL for a numeric sort key that orders by credit count, then by person index.

        A max over this key can use a hash aggregate, whereas a max over a struct would need a sort.
        """
        wide_count = (
            count_sql if self._fits_bigint else f"CAST({count_sql} AS decimal(19,0))"
        )
        return f"({wide_count} * {self._limit}L + {person_sql})"


class Casts:
    """The cast of each film, as person indices.

    ``ordinary`` has one row per film with its sorted ``cast`` of at most ``crowd_size`` people, and
    its ``stars``, the members with more than ``crowd_size`` credit rows of their own. ``crowds``
    holds the large casts as distinct (movie_id, person) rows, or is None if there are none.
    """

    def __init__(
        self, role_mapping: DataFrame, crowd_size: int, order: Sequence[str] = _ID_ORDER
    ):
        oversized = (
            role_mapping.groupBy("movie_id").count().filter(f"count > {crowd_size}")
        )
        self.people, (large_cast_films, metrics) = run_concurrently(
            role_mapping.sparkSession,
            [
                partial(PersonIndex, role_mapping, order),
                partial(
                    materialize_measured, oversized.select("movie_id"), n=F.count("*")
                ),
            ],
        )
        roles = self.people.number(role_mapping)
        self.crowds: DataFrame | None = None
        if metrics["n"]:
            hot_keys = HotKeys.find(role_mapping, "movie_id")
            large_cast_roles = hot_keys.join(
                roles.drop("n_rows"), large_cast_films, "semi"
            )
            self.crowds = materialize(large_cast_roles.distinct())
            roles = hot_keys.join(roles, large_cast_films, "anti")
        self.ordinary = materialize(
            roles.repartition("movie_id")
            .groupBy("movie_id")
            .agg(
                F.expr("sort_array(collect_set(person)) AS cast"),
                F.expr(
                    f"collect_set(IF(n_rows > {crowd_size}, person, NULL)) AS stars"
                ),
            )
        )

    def ordinary_roles(self, min_cast_size: int = 1) -> DataFrame:
        """Return distinct (movie_id, person) for ordinary casts of at least ``min_cast_size``."""
        eligible_casts = self.ordinary.filter(f"size(cast) >= {min_cast_size}")
        return eligible_casts.selectExpr("movie_id", "explode(cast) AS person")

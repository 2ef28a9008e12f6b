"""Streaming jobs for the movie and credit change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.history.merges import changed_versions, original_versions
from filmstar.operators.skew import HotKeys
from filmstar.plans.film_grain import credits
from filmstar.runtime import materialize
from filmstar.schemas import CHANGE_ORDER, CREDIT_COLUMNS
from filmstar.sources.merge_table import MergeTable
from filmstar.sources.warehouse import Warehouse
from filmstar.streaming.job import FileStreamJob


class CompanyCountsJob(FileStreamJob):
    """Incrementally maintains the dashboard's movie count per production company.

    A movie is counted once per genre. Its state row stores its current and previous company and
    count, so each batch applies deltas to the affected companies without a full recount.
    """

    name = "company_counts"
    feed = "movie_changes"

    def __init__(self, warehouse: Warehouse, movies: DataFrame, genres: DataFrame):
        super().__init__(warehouse)
        self.films = MergeTable(warehouse, f"{self.name}_films", ["movie_id"])
        self.table = MergeTable(warehouse, self.name, ["production_company"])
        self._movies = movies
        self._genres = genres

    def set_up(self) -> None:
        if self.table.exists():
            return
        # Also store movies that have genres but are not in the catalogue yet, with a zero count.
        genre_counts = (
            self._genres.distinct()
            .groupBy("movie_id")
            .agg(F.expr("count(*) AS n_genres"))
        )
        initial_versions = original_versions(self._movies).join(
            genre_counts, "movie_id", "right"
        )
        self.films.create(
            self._film_rows(initial_versions, "n_genres", "string(NULL)", "0L")
        )
        by_company = self.films.read().groupBy("production_company")
        self.table.create(by_company.agg(F.expr("sum(movie_count) AS movie_count")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.films.newer_with_stored(changed_versions(batch_df), CHANGE_ORDER)
        stored_cols = (
            "stored.n_genres",
            "stored.production_company",
            "stored.movie_count",
        )
        self.films.upsert(
            batch_id,
            self._film_rows(updates.filter("stored IS NOT NULL"), *stored_cols),
        )
        deltas = self.films.written_by(batch_id).selectExpr(
            """stack(2, production_company, movie_count, former_company, -former_count)
               AS (production_company, movie_count)"""
        )
        self.table.add_up(batch_id, deltas, ["movie_count"])

    def result(self) -> DataFrame:
        """Return the companies with a positive movie count, including the null company."""
        return self.table.read().filter("movie_count > 0")

    @staticmethod
    def _film_rows(
        versions: DataFrame,
        n_genres_expr: str,
        former_company_expr: str,
        former_count_expr: str,
    ) -> DataFrame:
        return versions.selectExpr(
            "movie_id",
            *CHANGE_ORDER,
            f"{n_genres_expr} AS n_genres",
            "production_company",
            f"IF(NOT is_deleted, {n_genres_expr}, 0) AS movie_count",
            f"{former_company_expr} AS former_company",
            f"{former_count_expr} AS former_count",
        )


class CreditMergeJob(FileStreamJob):
    """Upserts role and directing credits into a table initialized from the two mapping tables.

    A deleted credit is kept as a tombstone, so an older, late-arriving change cannot restore it.
    """

    name = "current_credits"
    feed = "credit_changes"

    def __init__(
        self, warehouse: Warehouse, role_mapping: DataFrame, director_mapping: DataFrame
    ):
        super().__init__(warehouse)
        self.table = MergeTable(warehouse, self.name, CREDIT_COLUMNS)
        self._starting = credits(role_mapping, director_mapping)

    def set_up(self) -> None:
        if not self.table.exists():
            self.table.create(
                self._starting.distinct().selectExpr(
                    *CREDIT_COLUMNS,
                    "true AS holds",
                    "true AS held_at_start",
                    "CAST(NULL AS timestamp_ntz) AS changed_at",
                    "bigint(NULL) AS change_id",
                )
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.table.newer_with_stored(batch_df, CHANGE_ORDER).selectExpr(
            *CREDIT_COLUMNS,
            *CHANGE_ORDER,
            "op != 'delete' AS holds",
            "stored.held_at_start <=> true AS held_at_start",
        )
        self.table.upsert(batch_id, updates)

    def role_mapping(self) -> DataFrame:
        """Return the active role credits."""
        return (
            self.table.read()
            .filter("holds AND category IS NOT NULL")
            .select(*CREDIT_COLUMNS)
        )

    def director_mapping(self) -> DataFrame:
        """Return the active directing credits."""
        return (
            self.table.read()
            .filter("holds AND category IS NULL")
            .select("movie_id", "name_id")
        )

    def result(self) -> DataFrame:
        """Return current movie counts and credits added and removed for each person in the feed."""
        stored_credits = self.table.read()
        affected_persons = materialize(
            stored_credits.filter("change_id IS NOT NULL").select("name_id").distinct()
        )
        return (
            HotKeys.find(self._starting, "name_id")
            .join(stored_credits.drop(*CHANGE_ORDER), affected_persons, "semi")
            .groupBy("name_id", "movie_id")
            .agg(
                F.expr("bool_or(holds AND category IS NOT NULL) AS performs"),
                F.expr("bool_or(holds AND category IS NULL) AS directs"),
                F.expr("count_if(holds AND NOT held_at_start) AS n_added"),
                F.expr("count_if(held_at_start AND NOT holds) AS n_removed"),
            )
            .groupBy("name_id")
            .agg(
                F.expr("count_if(performs) AS n_performed"),
                F.expr("count_if(directs) AS n_directed"),
                F.expr("sum(n_added) AS n_added"),
                F.expr("sum(n_removed) AS n_removed"),
            )
        )

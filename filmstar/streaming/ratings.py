"""Streaming jobs for the rating update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_ratio
from filmstar.functions.bands import rating_score
from filmstar.history.ratings import complete_readings, original_readings
from filmstar.operators.ordered import with_previous_value
from filmstar.operators.ranking import greatest_per_key
from filmstar.operators.skew import HotKeys
from filmstar.plans.film_grain import film_ratings
from filmstar.schemas import RATINGS, READING_ORDER
from filmstar.sources.merge_table import MergeTable
from filmstar.sources.slotted import Slots, SlottedTable
from filmstar.sources.warehouse import BATCH_COLUMN, Warehouse
from filmstar.streaming.job import FileStreamJob


class RatingUpdateLog:
    """Deduplicated log of rating updates, each stored under the batch it first arrived in."""

    def __init__(self, warehouse: Warehouse, name: str, extra_columns_ddl: str):
        self._warehouse = warehouse
        self._name = name
        self._schema = f"update_id bigint, movie_id string, rated_at timestamp_ntz, {extra_columns_ddl}"

    def set_up(self) -> None:
        """Create the log if it does not exist."""
        if not self._warehouse.exists(self._name):
            self._warehouse.create_batched(self._name, self._schema)

    def add(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Write the updates not seen in an earlier batch, and return the full log.

        IDs increase with arrival order, so the duplicate lookup skips all but the recent files.
        """
        min_update_id = updates.agg(F.min("update_id")).scalar()
        log_df = self._warehouse.table(self._name)
        recent_updates = log_df.filter(f"{BATCH_COLUMN} < {batch_id}").filter(
            F.col("update_id") >= min_update_id
        )
        new_updates = updates.distinct().join(
            recent_updates.select("update_id"), "update_id", "anti"
        )
        self._warehouse.write_batch(self._name, batch_id, new_updates)
        return self._warehouse.batches(self._name)


class CurrentRatingsJob(FileStreamJob):
    """Maintains each movie's latest complete rating and its band, initialized from ``ratings``."""

    name = "current_ratings"
    feed = "rating_updates"

    def __init__(self, warehouse: Warehouse, ratings: DataFrame):
        super().__init__(warehouse)
        self.table = MergeTable(warehouse, self.name, ["movie_id"])
        self._ratings = ratings

    def set_up(self) -> None:
        if not self.table.exists():
            initial_ratings = original_readings(film_ratings(self._ratings))
            self.table.create(
                initial_ratings.withColumn("rating_score", rating_score())
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.table.newer(complete_readings(batch_df), READING_ORDER)
        self.table.upsert(batch_id, updates.withColumn("rating_score", rating_score()))

    def result(self) -> DataFrame:
        """Return one row per movie; ``rated_at`` is null if it still has its catalogue rating."""
        return self.table.read().select(*RATINGS.columns, "rating_score", "rated_at")


class GenreRatingActivityJob(FileStreamJob):
    """Maintains daily rating activity metrics per genre from deduplicated updates.

    Each batch only increments the stored metrics, counting its new updates and the movies not
    already rated on that day. Movies without a genre are grouped under a null genre.
    """

    name = "genre_rating_activity"
    feed = "rating_updates"

    _COUNTS = ("n_updates", "n_movies", "n_late", "n_rated", "rating_tenths")

    def __init__(self, warehouse: Warehouse, genres: DataFrame):
        super().__init__(warehouse)
        self.log = RatingUpdateLog(
            warehouse,
            f"{self.name}_readings",
            "day date, avg_rating decimal(3,1), is_late boolean",
        )
        self.table = MergeTable(warehouse, self.name, ["day", "genre"])
        self._genres = genres
        self._film_genres = SlottedTable(
            warehouse, f"{self.name}_genres", Slots(["movie_id"])
        )

    def set_up(self) -> None:
        self.log.set_up()
        if not self.table.exists():
            self._film_genres.store(self._genres.distinct())
            count_columns_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
            self.table.create_empty(f"day date, genre string, {count_columns_ddl}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.selectExpr(
            "update_id",
            "movie_id",
            "rated_at",
            "date(rated_at) AS day",
            "avg_rating",
            "received_at > rated_at + INTERVAL 1 HOUR AS is_late",
        )
        deltas = self._gains(self.log.add(updates, batch_id), batch_id)
        self.table.add_up(batch_id, deltas, self._COUNTS)

    def result(self) -> DataFrame:
        """Return update, movie and late (over 1 hour) counts and mean rating per day and genre."""
        avg_rating = rounded_ratio("rating_tenths", F.col("n_rated") * 10)
        return (
            self.table.read()
            .withColumn("avg_rating", avg_rating)
            .drop("n_rated", "rating_tenths")
        )

    def _gains(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        new_updates = log_df.filter(f"{BATCH_COLUMN} = {batch_id}")
        min_day = new_updates.agg(F.min("day")).scalar()
        prior_updates = log_df.filter(f"{BATCH_COLUMN} < {batch_id}").filter(
            F.col("day") >= min_day
        )
        movie_deltas = (
            new_updates.unionByName(
                prior_updates.select("movie_id", "day", BATCH_COLUMN),
                allowMissingColumns=True,
            )
            .groupBy("movie_id", "day")
            .agg(
                F.expr("count(update_id) AS n_updates"),
                F.expr(f"bigint(min({BATCH_COLUMN}) = {batch_id}) AS n_movies"),
                F.expr("count_if(is_late) AS n_late"),
                F.expr("count(avg_rating) AS n_rated"),
                F.expr("coalesce(sum(bigint(avg_rating * 10)), 0) AS rating_tenths"),
            )
            .filter("n_updates > 0")
        )
        return movie_deltas.join(
            self._film_genres.read_for(new_updates), "movie_id", "left"
        )


class RatingBandChangesJob(FileStreamJob):
    """Tracks the updates that moved a movie from one rating band to another.

    A late-arriving update can add or retract transitions, so for each movie in a batch they are
    recomputed from its earliest new update onwards. Earlier updates need not be read: the table
    also stores each movie's first update, with a null ``old_score``, so the last stored row
    before the cutoff provides the starting band.
    """

    name = "rating_band_changes"
    feed = "rating_updates"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.log = RatingUpdateLog(
            warehouse, f"{self.name}_readings", "new_score string"
        )
        partitioning = Slots(["movie_id"], spread_by="update_id")
        self.table = MergeTable(warehouse, self.name, ["update_id"], partitioning)

    def set_up(self) -> None:
        self.log.set_up()
        if not self.table.exists():
            self.table.create_empty(
                "update_id bigint, movie_id string, rated_at timestamp_ntz, "
                "old_score string, new_score string"
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.filter("avg_rating IS NOT NULL").select(
            "update_id", "movie_id", "rated_at", rating_score().alias("new_score")
        )
        log_df = self.log.add(updates, batch_id)
        band_unchanged = "old_score <=> new_score"
        # A new update that leaves the band unchanged has no stored row to delete.
        changes = self._reopened(log_df, batch_id).filter(
            f"{BATCH_COLUMN} < {batch_id} OR NOT {band_unchanged}"
        )
        self.table.upsert(batch_id, changes, delete_if=band_unchanged)

    def result(self) -> DataFrame:
        """Return one row per transition, with the old and new rating bands."""
        return self.table.read().filter("old_score IS NOT NULL")

    def _reopened(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each movie's updates from its earliest in the batch, with their previous bands."""
        new_updates = log_df.filter(f"{BATCH_COLUMN} = {batch_id}")
        cutoffs = new_updates.groupBy("movie_id").agg(F.min("rated_at").alias("since"))
        recent_updates = log_df.filter(
            F.col("rated_at") >= new_updates.agg(F.min("rated_at")).scalar()
        )
        transitions = self.table.read_for(new_updates).drop("old_score")
        hot_keys = HotKeys.find(
            recent_updates.unionByName(transitions, allowMissingColumns=True),
            "movie_id",
        )
        prior_transitions = hot_keys.join(transitions, cutoffs).filter(
            "rated_at < since"
        )
        affected_updates = hot_keys.join(recent_updates, cutoffs).filter(
            "rated_at >= since"
        )
        timeline = affected_updates.unionByName(
            greatest_per_key(prior_transitions, ["movie_id"], READING_ORDER),
            allowMissingColumns=True,
        )
        recomputed = with_previous_value(
            timeline, hot_keys, READING_ORDER, "new_score", "old_score"
        )
        return recomputed.filter("rated_at >= since")

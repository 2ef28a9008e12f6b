"""Base class for streaming jobs: file source, checkpoint recovery and replay of a stored feed.

The feeds accept arbitrarily late messages, so no watermark can bound a state store. The jobs keep
their state in warehouse tables instead. Every write is keyed by its micro-batch ID, so
reprocessing a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmstar.runtime import run_concurrently
from filmstar.schemas import FEED_SCHEMAS
from filmstar.sources.feeds import arrival_batches
from filmstar.sources.warehouse import Warehouse


class FileStreamJob(ABC):
    """Streams Parquet files from a landing directory into warehouse tables.

    Subclasses set the job ``name``, the ``feed`` that determines the input schema, and the
    ``arrival`` column that gives the arrival order. The checkpoint is stored in the warehouse
    directory, alongside the tables it tracks.
    """

    name: str
    feed: str
    arrival = "received_at"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def set_up(self) -> None:
        """Create the job's tables if they do not exist."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be safe to retry after an interruption at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def start(
        self, landing_dir: str, max_files: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self.set_up()
        reader = self.warehouse.spark.readStream.schema(FEED_SCHEMAS[self.feed])
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            reader.parquet(landing_dir)
            .writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/_checkpoints/{self.name}",
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, max_files, availableNow=True).awaitTermination()

    def replay(
        self, feed_df: DataFrame, landing_dir: str, num_batches: int = 3
    ) -> DataFrame:
        """Backfill from a stored feed and return the result.

        The feed is written to the landing directory in batches, in arrival order. The stream
        stops after each batch and resumes from its checkpoint for the next.
        """
        split_feed = partial(arrival_batches, feed_df, num_batches, self.arrival)
        batches, _ = run_concurrently(self.warehouse.spark, [split_feed, self.set_up])
        for batch_df in batches:
            batch_df.write.mode("append").parquet(landing_dir)
            self.catch_up(landing_dir)
        return self.result()

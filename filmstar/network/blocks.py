"""Block-partitioned credit graph for iterative message-passing jobs.

Films and people are each partitioned into blocks. A *tile* holds the credits between one film block
and one person block. Tiles are cached with their blocks and never reshuffled. Blocks exchange one
message per tile with a value per person, in an order known to both sides, so neither credits nor
keys are shuffled.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.ordered import number_rows
from filmstar.operators.skew import HotKeys, skew_join
from filmstar.runtime import cached, checkpoint, materialize
from filmstar.sizing import hot_key_threshold, partitions_for

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum block size as a multiple of the hot key threshold: four million credits by default.
_BLOCK_SIZE = 80

# A film or person with more than this fraction of a block's credits is treated as skewed.
_SKEW_THRESHOLD = 0.25

_ITERATIONS_PER_CHECKPOINT = 8

_TILE_SCHEMA = (
    "block int, other int, people array<bigint>, n_films array<int>, films array<int>"
)


def flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return table[column].combine_chunks().flatten().to_numpy()


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, which must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(offsets, len(values)), pa.int32()), values
    )


class Block:
    """The tiles of one block, concatenated into flat arrays.

    Each entry of ``people`` has ``n_films`` credits in its tile. A film block lists these credits
    in ``films`` as block-local film indices. The first indices are reserved for the skewed films of
    the whole graph.
    """

    def __init__(self, tiles: pa.Table):
        tiles = tiles.sort_by("other")
        self._address = {"block": tiles["other"], "other": tiles["block"]}
        self._starts = tiles["people"].combine_chunks().offsets.to_numpy()[:-1]
        self.people = flatten_list_column(tiles, "people")
        self.n_films = flatten_list_column(tiles, "n_films")
        self.films = (
            flatten_list_column(tiles, "films")
            if "films" in tiles.column_names
            else None
        )

    def send(self, values: np.ndarray) -> pa.Table:
        """Build a message to each tile's other block, with one value per entry of ``people``."""
        return pa.table(self._address | {"sent": _to_list_array(values, self._starts)})

    @staticmethod
    def receive(messages: pa.Table) -> np.ndarray:
        """Return the received values, aligned with ``people``."""
        return flatten_list_column(messages.sort_by("other"), "sent")


def group_by_block(block_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct block id, collecting each column's values into a list."""
    order = np.argsort(block_ids, kind="stable")
    offsets = run_starts(block_ids[order])
    list_columns = {
        name: _to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table(
        {"block": block_ids[order[offsets]].astype(np.int32)} | list_columns
    )


class CreditBlocks:
    """Deduplicated credits partitioned into tiles, cached until ``exit_stack`` is closed.

    ``people`` maps each name_id to a 1-based ``person`` index in id order. A person's block is that
    index modulo ``n_blocks``. ``busy`` lists the skewed people and ``crowds`` the skewed films. The
    credits of a skewed film are distributed across all film blocks.
    """

    def __init__(self, credits: DataFrame, exit_stack: ExitStack):
        spark = credits.sparkSession
        edges = credits.select("movie_id", "name_id")
        credit_counts = number_rows(
            edges.groupBy("name_id").count(), ["name_id"], "person"
        )
        self.people = credit_counts.drop("count")
        self.n_people, n_credits = credit_counts.selectExpr(
            "count(*)", "nvl(sum(count), 0)"
        ).first()
        parallelism = min(
            partitions_for(spark, n_credits), spark.sparkContext.defaultParallelism
        )
        n_waves = ceil(
            n_credits / (parallelism * _BLOCK_SIZE * hot_key_threshold(spark))
        )
        self.n_blocks = parallelism * max(n_waves, 1)

        # Each block has only a few skewed people and films, so collecting them is safe.
        threshold = max(
            hot_key_threshold(spark), int(_SKEW_THRESHOLD * n_credits / self.n_blocks)
        )
        self.busy = [
            row.person for row in credit_counts.filter(f"count > {threshold}").collect()
        ]
        edges = edges.dropna()
        skewed_edges = edges.filter(
            HotKeys.with_at_least(threshold, edges, "movie_id").is_hot
        )
        self.crowds = [
            row.movie_id for row in skewed_edges.select("movie_id").distinct().collect()
        ]

        tiles = materialize(self._tiles(skew_join(edges, self.people, "name_id")))
        transposed = tiles.selectExpr(
            "other AS block", "block AS other", "people", "n_films"
        )
        self._of_films, self._of_people = (
            exit_stack.enter_context(
                cached(self.delivered(side).sortWithinPartitions("block"))
            )
            for side in (tiles, transposed)
        )

    def delivered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per ``block``."""
        return df.repartitionById(self.n_blocks, "block")

    def settled(self, messages: DataFrame, iteration: int) -> DataFrame:
        """Checkpoint ``messages`` if skewed films will read them twice or the lineage is long."""
        is_checkpoint_due = (
            iteration > 0 and iteration % _ITERATIONS_PER_CHECKPOINT == 0
        )
        return checkpoint(messages) if self.crowds or is_checkpoint_due else messages

    def at_films(self, messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each film ``Block`` and its messages."""
        return self._visit(self._of_films, messages, func, schema)

    def at_people(
        self, messages: DataFrame | None, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each person ``Block`` and its messages, if any."""
        return self._visit(self._of_people, messages, func, schema)

    def _visit(
        self, tiles: DataFrame, messages: DataFrame | None, func: Callable, schema: str
    ) -> DataFrame:
        # The messages derive from the same tiles, so re-alias the columns to avoid ambiguity.
        blocks = tiles.toDF(*tiles.columns).groupBy("block")
        if messages is None:
            return blocks.applyInArrow(lambda table: func(Block(table), None), schema)
        cogrouped = blocks.cogroup(self.delivered(messages).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda table, incoming: func(Block(table), incoming), schema
        )

    def _tiles(self, credits: DataFrame) -> DataFrame:
        n_blocks = self.n_blocks
        skewed_films = self.crowds
        people_per_block = self.n_people // self.n_blocks + 1

        def build_tiles(table: pa.Table) -> pa.Table:
            movie_ids = table["movie_id"]
            movie_ids = pa.concat_arrays(
                [pa.array(skewed_films, movie_ids.type), *movie_ids.chunks]
            )
            shape = (n_blocks, people_per_block, len(movie_ids))
            local_indices, person_blocks = np.divmod(
                table["person"].to_numpy(), n_blocks
            )
            film_indices = movie_ids.dictionary_encode().indices.to_numpy()[
                len(skewed_films) :
            ]
            edge_keys = np.sort(
                np.ravel_multi_index(
                    (person_blocks, local_indices, film_indices), shape
                )
            )
            person_keys, film_indices = np.divmod(
                edge_keys[run_starts(edge_keys)], len(movie_ids)
            )
            person_offsets = run_starts(person_keys)
            person_blocks, local_indices = np.divmod(
                person_keys[person_offsets], people_per_block
            )
            tile_offsets = run_starts(person_blocks)
            return pa.table(
                {
                    "block": pa.repeat(table["block"][0], len(tile_offsets)),
                    "other": person_blocks[tile_offsets].astype(np.int32),
                    "people": _to_list_array(
                        local_indices * n_blocks + person_blocks, tile_offsets
                    ),
                    "n_films": _to_list_array(
                        np.diff(person_offsets, append=len(film_indices)).astype(
                            np.int32
                        ),
                        tile_offsets,
                    ),
                    "films": _to_list_array(
                        film_indices.astype(np.int32), person_offsets[tile_offsets]
                    ),
                }
            )

        skew_key = F.when(F.col("movie_id").isin(skewed_films), F.col("person"))
        block = F.pmod(
            skew_key.otherwise(F.xxhash64("movie_id")), F.lit(n_blocks)
        ).cast("int")
        partitioned = self.delivered(
            credits.select(block.alias("block"), "movie_id", "person")
        )
        return partitioned.groupBy("block").applyInArrow(build_tiles, _TILE_SCHEMA)


@contextmanager
def credit_blocks(credits: DataFrame) -> Iterator[CreditBlocks]:
    """Yield the cached blocks of ``credits``, backed by a copy in shared scratch storage."""
    with ExitStack() as exit_stack:
        yield CreditBlocks(credits, exit_stack)

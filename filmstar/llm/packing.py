"""Bin-pack document pieces into as few training sequences as possible.

Only the histogram of lengths is collected to the driver. The resulting plan gives the number of
sequences for each combination of lengths, and each piece is assigned a slot by its row number.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.llm.batches import sizes_to_offsets
from filmstar.llm.configurations import Configuration, plan_sequences
from filmstar.llm.frames import pack_input_columns, unpack_with_results
from filmstar.operators.ordered import number_rows
from filmstar.runtime import materialize


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of (doc_id, piece, length).

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Pieces of equal length are ordered by a hash of their ids, so the assignment is deterministic.

    Duplicate rows and rows with a null id are packed too, but rows with a null length or a length
    below 1 get null results. Other columns are kept unless a result has the same name. Raises
    ``ValueError`` if a piece is longer than ``capacity``.
    """
    materialized = materialize(
        pieces.select(
            pack_input_columns(pieces),
            F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1)).alias(
                "length"
            ),
            F.xxhash64("doc_id", "piece").alias("draw"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    counts = np.zeros(capacity + 2, np.int64)
    for length, count in materialized.groupBy("length").count().collect():
        counts[length] = count
    if counts[-1]:
        raise ValueError(
            f"{counts[-1]} pieces are longer than the capacity of {capacity}"
        )

    # Plan size is bounded by the capacity: each pricing step adds one configuration per length.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts[:-1]))
    )
    assigned = (
        number_rows(
            materialized.filter("length > 0"), ["length", "draw", "copy"], "number"
        )
        .join(F.broadcast(slots), "length")
        .filter("number BETWEEN first_number AND last_number")
        .withColumn("sequence_id", F.expr("first_sequence + number - first_number"))
        .unionByName(materialized.filter("length = 0"), allowMissingColumns=True)
    )
    return unpack_with_results(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: (sequence_id, ids, doc_ids, lengths).

    ``doc_ids`` and ``lengths`` list the pieces in order, for masking attention between documents.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Return one row per slot of each configuration, with its range of piece row numbers."""
    slots = sorted(
        (length, first_sequence, offset, n_sequences)
        for (lengths, n_sequences), first_sequence in zip(
            plan.items(), accumulate([0, *plan.values()])
        )
        for length, offset in zip(lengths, accumulate([0, *lengths]))
    )
    length, first_sequence, offset, n_sequences = (
        np.array(slots, np.int64).reshape(-1, 4).T
    )
    row_bounds = sizes_to_offsets(n_sequences)
    return pa.table(
        {
            "length": length,
            "first_number": row_bounds[:-1] + 1,
            "last_number": row_bounds[1:],
            "first_sequence": first_sequence,
            "offset": offset,
        }
    )

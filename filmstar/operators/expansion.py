"""Expand weighted rows into repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.sizing import tasks_for

# Maximum number of output rows generated from one shuffled row.
_CHUNK_SIZE = 2**14

_COPIES_PER_TASK = 5_000_000
_MAX_TASKS = 1_000_000


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str = "copy", n_copies: int = 0
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering its copies from 0 in ``index_col``.

    Each row's index range is split into chunks and only the chunks are shuffled, so a row with
    billions of copies is expanded across the whole cluster without shuffling the output.
    ``n_copies``, the sum of ``count_col``, raises parallelism when output far exceeds input.
    """

    def split_ranges(ranges_df: DataFrame, length: str | int, step: int) -> DataFrame:
        starts = f"sequence({index_col}, least({index_col} + {length}, {count_col}) - 1, {step}L)"
        return ranges_df.withColumn(index_col, F.explode(F.expr(starts)))

    full_ranges = df.filter(f"{count_col} > 0").withColumn(index_col, F.expr("0L"))
    chunks = split_ranges(
        split_ranges(full_ranges, count_col, _CHUNK_SIZE**2),
        _CHUNK_SIZE**2,
        _CHUNK_SIZE,
    )
    n_tasks = max(tasks_for(df), min(n_copies // _COPIES_PER_TASK, _MAX_TASKS))
    return split_ranges(chunks.repartition(n_tasks, *chunks.columns), _CHUNK_SIZE, 1)

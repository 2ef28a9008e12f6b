"""Read and write the stage, the landing directory for delivered text files.

Files are stored in the stage root or in one directory per delivery. A file that is too large to
write in one piece is stored as a directory of part files. These layouts can coexist::

    moviee.csv
    namess.csv/part-00000.txt
    delivery=2025-01-15/moviee.csv
    delivery=2025-01-15/file_name=namess.csv/part-00000.txt
"""

import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstar.runtime import COMPACT_PARQUET_OPTIONS, materialize, materialize_measured
from filmstar.schemas import FileFormat
from filmstar.sizing import tasks_for
from filmstar.sources.delimited import ends_inside_quotes

FILE_KEY = ["delivery", "file_name"]

# An embedded line feed would split a line in two, and readers drop a leading byte order mark, so
# ``write_stage`` escapes both and uses this partition key to mark its output as escaped.
_ESCAPED_FILE = "escaped_file"
_ESCAPES = {"\ufdd0": "\ufdd00", "\n": "\ufdd01", "\ufeff": "\ufdd02"}


def read_stage(
    spark: SparkSession, stage_dir: str, file_format: FileFormat = FileFormat()
) -> DataFrame:
    """Read all staged records as (delivery, file_name, line), without headers or line terminators.

    ``delivery`` is null for files outside a delivery directory. Filters on the first two columns
    prune whole files, and large files are read in splits.
    """
    paths_by_layout = _list_paths_by_layout(spark, stage_dir)
    if not paths_by_layout:
        return spark.sql(
            "SELECT date(NULL) AS delivery, '' AS file_name, '' AS line LIMIT 0"
        )
    # Partition discovery handles one layout per scan. With a single layout, listing the root is fastest.
    scans = (
        layout.read(
            spark,
            stage_dir,
            sorted(paths) if len(paths_by_layout) > 1 else None,
            file_format,
        )
        for layout, paths in paths_by_layout.items()
    )
    lines = reduce(DataFrame.union, scans)
    if file_format.header_lines or file_format.multi_line:
        return _records(lines, file_format)
    return lines.select(*FILE_KEY, "line")


def write_stage(stage_lines: DataFrame, stage_dir: str) -> None:
    """Append (line_id, delivery, file_name, line) rows to a stage as text files.

    Lines are range-partitioned into part files, so that no single task writes a whole large file.
    """
    sort_columns = [*FILE_KEY, "line_id"]
    escaped_line = F.col("line")
    for character, escape_sequence in _ESCAPES.items():
        escaped_line = F.replace(escaped_line, F.lit(character), F.lit(escape_sequence))
    (
        stage_lines.repartitionByRange(tasks_for(stage_lines), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("delivery", F.col("file_name").alias(_ESCAPED_FILE), escaped_line)
        .write.mode("append")
        .partitionBy("delivery", _ESCAPED_FILE)
        .text(stage_dir, lineSep="\n")
    )


class _Layout(NamedTuple):
    """A directory layout readable in one scan: files that share a ``name`` or a partition ``key``."""

    is_dated: bool
    key: str | None
    name: str | None

    def read(
        self,
        spark: SparkSession,
        stage_dir: str,
        paths: list[str] | None,
        file_format: FileFormat,
    ) -> DataFrame:
        """Read lines from ``paths`` (the whole stage if None), with their file path and split offset."""
        is_partitioned = self.is_dated or self.key is not None
        text_df = spark.read.option("basePath", stage_dir).text(
            paths or stage_dir,
            lineSep=file_format.line_end,
            recursiveFileLookup=not is_partitioned,
        )
        line = F.col("value")
        if self.key == _ESCAPED_FILE:
            for character, escape_sequence in reversed(_ESCAPES.items()):
                line = F.replace(line, F.lit(escape_sequence), F.lit(character))
        return text_df.select(
            F.expr("delivery" if self.is_dated else "NULL")
            .cast("date")
            .alias("delivery"),
            (F.col(self.key) if self.key else F.lit(self.name))
            .cast("string")
            .alias("file_name"),
            line.alias("line"),
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split"),
        )


def _list_paths_by_layout(
    spark: SparkSession, stage_dir: str
) -> dict[_Layout, set[str]]:
    """List the paths of staged files and part-file directories, grouped by layout."""
    root = spark._jvm.org.apache.hadoop.fs.Path(stage_dir)
    fs = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    root_depth = fs.makeQualified(root).depth()
    paths_by_layout = defaultdict(set)
    for uri in spark.read.text(stage_dir, recursiveFileLookup=True).inputFiles():
        segments = [
            unquote(segment)
            for segment in urlsplit(uri).path.split("/")[root_depth + 1 :]
        ]
        is_dated = len(segments) > 1 and bool(
            re.fullmatch(r"delivery=\d{4}-\d\d-\d\d", segments[0])
        )
        *_, name = segments = segments[: 2 if is_dated else 1]
        key_match = re.match(f"(file_name|{_ESCAPED_FILE})=", name)
        layout = (
            _Layout(is_dated, key_match[1], None)
            if key_match
            else _Layout(is_dated, None, name)
        )
        glob_escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", "/".join(segments))
        paths_by_layout[layout].add(f"{stage_dir}/{glob_escaped_path}")
    return paths_by_layout


def _records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Drop the header of each file or part file, and merge the lines of multiline records.

    Only files that contain a multiline quoted field are shuffled.
    """
    has_unclosed_quote = F.lit(file_format.multi_line) & ends_inside_quotes(
        F.col("line"), file_format
    )
    # Materialize the line ids because monotonically_increasing_id is non-deterministic.
    indexed_lines = materialize(
        lines.withColumns(
            {"place": F.monotonically_increasing_id(), "opens": has_unclosed_quote}
        ),
        COMPACT_PARQUET_OPTIONS,
    )
    file_stats, metrics = materialize_measured(
        indexed_lines.groupBy("file_path").agg(
            F.expr("min(IF(split = 0, place, NULL)) AS first_place"),
            F.expr("bool_or(opens) AS runs_on"),
        ),
        runs_on=F.bool_or("runs_on"),
    )
    data_lines = indexed_lines.join(F.broadcast(file_stats), "file_path").filter(
        f"split > 0 OR place - first_place >= {file_format.header_lines}"
    )
    records = data_lines.filter("NOT runs_on").select(*FILE_KEY, "line")
    if not metrics["runs_on"]:
        return records
    return records.union(
        materialize(_merge_multiline_records(data_lines.filter("runs_on"), file_format))
    )


def _merge_multiline_records(
    data_lines: DataFrame, file_format: FileFormat
) -> DataFrame:
    # Quote state must be tracked from the start of a file, so each file is processed by one task.
    file_window = Window.partitionBy("file_path").orderBy("split", "place")
    # Each line either sets the quote state outright, or preserves or toggles the previous state.
    stays_open = ends_inside_quotes(
        F.concat(F.lit(file_format.quote), "line"), file_format
    )
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_state = F.last(
        F.expr("IF(opens = stays_open, opens != flipped, NULL)"), ignorenulls=True
    )
    record_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    return (
        data_lines.withColumn("stays_open", stays_open)
        .withColumn(
            "flipped",
            F.expr("count_if(opens AND NOT stays_open)").over(running_window) % 2 == 1,
        )
        .withColumn(
            "closed",
            F.coalesce(base_state.over(running_window), F.lit(False))
            == F.col("flipped"),
        )
        .withColumn(
            "record", F.count_if("closed").over(running_window) - F.expr("int(closed)")
        )
        .groupBy(*FILE_KEY, "file_path", "record")
        .agg(F.array_join(record_lines["line"], file_format.line_end).alias("line"))
        .select(*FILE_KEY, "line")
    )

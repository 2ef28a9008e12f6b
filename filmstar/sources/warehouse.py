"""A Spark database of managed Parquet tables, with writes that are safe to interrupt and retry."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.runtime import COMPACT_PARQUET_OPTIONS, new_scratch_path

BATCH_COLUMN = "batch"
SLOT_COLUMN = "key_slot"

_NEXT_SUFFIX = "__next"
_OLD_SUFFIX = "__old"


def schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string, with all columns nullable."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


class Warehouse:
    """A database in the session catalog, created if it does not exist.

    All state is stored in the catalog and its tables, so a new instance can resume after an
    interruption. Assumes a single writer per table at a time.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        if spark.catalog.databaseExists(_quote_identifier(database)):
            self._settle_interrupted_swaps()
        else:
            self._create_database(location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in shared scratch space."""
        return cls(spark, f"filmstar_{uuid4().hex}", new_scratch_path(spark))

    @property
    def location(self) -> str:
        """The URI of the database directory."""
        return self.spark.catalog.getDatabase(self.database).locationUri

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table or view exists in the database."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def create(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        n_buckets: int | None = None,
    ) -> None:
        """Create an empty table, dropping any existing table with the same name.

        If ``n_buckets`` is set, the table is bucketed and sorted by ``key_slot``.
        """
        self.drop(name)
        options = COMPACT_PARQUET_OPTIONS | (
            {"partitionOverwriteMode": "dynamic"} if partition_by else {}
        )
        options_sql = ", ".join(
            f"'{option}' '{value}'" for option, value in options.items()
        )
        clauses = f"OPTIONS ({options_sql})"
        if partition_by:
            clauses += f" PARTITIONED BY ({', '.join(partition_by)})"
        if n_buckets:
            clauses += f" CLUSTERED BY ({SLOT_COLUMN}) SORTED BY ({SLOT_COLUMN}) INTO {n_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({schema}) USING parquet {clauses}"
        )

    def drop(self, *names: str) -> None:
        """Drop the given tables if they exist."""
        for name in filter(self.exists, names):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self._insert(name, df, overwrite=False)

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(name, df, overwrite=True)

    def partitions(self, name: str) -> list[str]:
        """Return the values of a table's single partition column as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(name)}"
        ).collect()
        return [row.partition.split("=", 1)[1] for row in partition_rows]

    def n_buckets(self, name: str) -> int:
        """Return the bucket count of a bucketed table."""
        return int(self._detail(name, "Num Buckets"))

    def add_partition(
        self, name: str, column: str, value: str, df: DataFrame, options: dict[str, str]
    ) -> None:
        """Write ``df`` to a new directory under the table, then register it as a partition.

        Unlike an insert, this avoids evaluating the partition value for each row, and preserves
        the case of column names in the ``options`` passed to the Parquet writer.
        """
        target = self.qualified(name)
        partition_dir = f"{self._detail(name, 'Location')}/{uuid4().hex}"
        df = df.to(self.spark.table(target).drop(column).schema)
        df.write.options(**COMPACT_PARQUET_OPTIONS | options).parquet(partition_dir)
        self.spark.sql(
            f"ALTER TABLE {target} ADD PARTITION ({column} = '{value}') LOCATION :folder",
            {"folder": partition_dir},
        )

    def drop_partition(self, name: str, column: str, value: object) -> None:
        """Drop a partition if it exists."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({column} = '{value}')"
        )

    def create_batched(
        self, name: str, schema: str, n_buckets: int | None = None
    ) -> None:
        """Create an empty table partitioned by batch id."""
        self.create(name, f"{schema}, {BATCH_COLUMN} bigint", [BATCH_COLUMN], n_buckets)

    def batches(self, name: str) -> DataFrame:
        """Read all batches of a table. Spark needs the partition filter to get their actual size."""
        return self.table(name).filter(f"{BATCH_COLUMN} >= 0")

    def last_batch(self, name: str) -> int:
        """Return the id of the last fully written batch, or -1 if there is none."""
        return max(map(int, self.partitions(name)), default=-1)

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch to its own partition idempotently, replacing any earlier write of it."""
        self.drop_partition(name, BATCH_COLUMN, batch_id)
        self.overwrite_partitions(name, df.withColumn(BATCH_COLUMN, F.lit(batch_id)))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_id})"
        )

    def replace(
        self, name: str, df: DataFrame, n_buckets: int | None = None
    ) -> DataFrame:
        """Create or replace a table from ``df`` and return it. A failed write keeps the old table."""
        self.prepare(name, df, n_buckets)
        self.publish(name)
        return self.table(name)

    def prepare(self, name: str, df: DataFrame, n_buckets: int | None = None) -> None:
        """Write ``df`` to a shadow table for ``publish`` to swap in."""
        self.create(name + _NEXT_SUFFIX, schema_ddl(df), n_buckets=n_buckets)
        self._insert(name + _NEXT_SUFFIX, df, overwrite=False)

    def publish(self, name: str) -> None:
        """Replace a table with the shadow table written by ``prepare``."""
        self.rename_over(name + _NEXT_SUFFIX, name)

    def rename_over(self, source: str, name: str) -> None:
        """Rename ``source`` to ``name``, dropping any existing target only after the swap."""
        if self.exists(name):
            self.drop(name + _OLD_SUFFIX)
            self._rename(name, name + _OLD_SUFFIX)
        self._rename(source, name)
        self.drop(name + _OLD_SUFFIX)

    def _create_database(self, location: str | None) -> None:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
        if location is None:
            self.spark.sql(create_sql)
        else:
            self.spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        existing_files = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        if existing_files.inputFiles():
            raise RuntimeError(
                f"{self.location} holds files that the catalog does not know; "
                "a warehouse that outlives its session needs a persistent metastore"
            )

    def _settle_interrupted_swaps(self) -> None:
        """Restore each backup left by an interrupted swap, or drop it if the new table exists."""
        backups = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)} LIKE '*{_OLD_SUFFIX}'"
        )
        for backup_name in (
            row.tableName for row in backups.collect() if not row.isTemporary
        ):
            if self.exists(backup_name.removesuffix(_OLD_SUFFIX)):
                self.drop(backup_name)
            else:
                self._rename(backup_name, backup_name.removesuffix(_OLD_SUFFIX))

    def _detail(self, name: str, key: str) -> str:
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}[key]

    def _rename(self, source: str, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(source)} RENAME TO {self.qualified(name)}"
        )

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        target = self.qualified(name)
        df = df.select(*self.spark.table(target).columns)
        if SLOT_COLUMN in df.columns:
            # Repartition to one task per bucket; otherwise every task writes a file to every bucket.
            df = df.repartition(self.n_buckets(name), SLOT_COLUMN)
        df.write.insertInto(target, overwrite)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

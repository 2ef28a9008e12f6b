"""Test that tables survive failed writes and that batch writes are idempotent."""

import re
from unittest.mock import MagicMock

import pytest

from filmstar.runtime import new_scratch_path
from filmstar.sources.tables import read_table
from filmstar.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, stopping_before

SCHEMA = "key string, version bigint"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session)


def test_warehouse_rejects_existing_location_missing_from_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(RuntimeError, match="persistent metastore"):
        Warehouse(spark, f"{warehouse.database}_again", warehouse.location)


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('broken')")
        )
    assert warehouse.table("numbers").count() == 3
    assert warehouse.replace("numbers", spark.range(5)).count() == 5


def test_table_is_restored_after_interrupted_swap(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with stopping_before(Warehouse, "_rename", lambda source, name: name == "numbers"):
        warehouse.replace("numbers", spark.range(5))
    assert Warehouse(spark, warehouse.database).table("numbers").count() == 3


def test_write_batch_overwrites_existing_batch(spark, warehouse):
    warehouse.create_batched("numbers", "id bigint")
    for batch_id, size in [(0, 2), (1, 5), (1, 1), (2, 4), (2, 0)]:
        warehouse.write_batch("numbers", batch_id, spark.range(size))
    assert_same_rows(collect_rows(warehouse.table("numbers")), [(0, 0), (1, 0), (0, 1)])
    assert warehouse.last_batch("numbers") == 2


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the scans that feed an exchange before any join has filtered their rows."""
    nodes = re.findall(r"Exchange|\w+Join|FileScan parquet [\w.]+", plan)
    return [
        node
        for parent, node in zip(nodes, nodes[1:])
        if parent == "Exchange" and "Scan" in node
    ]

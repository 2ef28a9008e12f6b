"""Merge, history and snapshot queries over a directory of Parquet tables.

Each query initialises its tables from the catalogue in a new database in shared scratch space,
then replays a stored change feed against them in arrival order.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from filmstar.plans.star import build_date_dimension
from filmstar.runtime import run_concurrently
from filmstar.schemas import CATALOGUE_DATE
from filmstar.sources.tables import read_catalogue, read_table, read_tables
from filmstar.sources.warehouse import Warehouse

HISTORY_RUNS = 2
MERGE_BATCHES = 3
AS_OF_DATES = (date(2025, 2, 14), date(2025, 6, 30), date(2025, 12, 31))

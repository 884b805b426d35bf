"""Reads the history tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One history table (or the raw topic messages) of the folder ``base``.

    The declared schema is applied, so nothing is inferred and Parquet column pruning
    and filter pushdown reach the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).machine_status_log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


class PlantTables:
    """The tables of a folder restricted to some plants (a semi-join on plant_id).

    The plants' numbers are sent to all tasks, so that histories are neither shuffled nor sorted.
    """

    def __init__(self, tables: Tables, plants: DataFrame):
        self._t = tables
        self._plants = plants

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self._t, name).join(F.broadcast(self._plants), "plant_id", "left_semi")

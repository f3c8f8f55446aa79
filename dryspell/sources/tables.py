"""Typed scans of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.schemas import INPUTS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def state(spark: SparkSession, root: str, name: str) -> str:
    """A digest that changes when a file of the table is added, removed or rewritten.

    Only the list of files is read, not what they hold.
    """
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{name}.parquet")
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return ":".join(map(str, files.agg(F.count("*"), digest).first()))


class Inputs:
    """Lazy handles on every input table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

"""Read raw source extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import LOGS, SOURCES


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source extract from ``root`` with its declared schema."""
    return spark.read.schema(SOURCES.get(name) or LOGS[name]).parquet(source_path(root, name))


class Sources:
    """The source extracts of one delivery folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES or name in LOGS:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return source_path(self.root, name)

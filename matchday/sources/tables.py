"""Access to the landed feed tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``.

    Catalyst prunes columns and pushes filters into the scan, so callers
    select only what they use and filter as early as they like. Landing jobs
    pass the feed's fixed ``schema``; fields unknown to it are left out.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_source(root: str, name: str) -> str:
    """Where a stream finds a landed table, be it one file or a folder of files.

    A stream takes a single file only by a pattern, so this is one that
    matches the table alone.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


class Feeds:
    """Lazily opened tables of one landed data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

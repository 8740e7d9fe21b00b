"""Helpers shared by the text operators: stored steps, bounded samples and connected groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import checkpoint_root


class Scratch:
    """Intermediate tables of one run, in a new folder under the shared checkpoint folder.

    A stored step is read back as a plain table: its plan is short, and a lost
    executor costs no more than the step at hand.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/steps-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; an earlier table of that name in this run is removed."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        if name in self.paths:
            self.remove(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of a smaller table.

    Used only to fit classifiers. The same rows are chosen in every run.
    """
    total = df.count()
    return df if total <= rows else df.filter(F.pmod(F.xxhash64(key), F.lit(total)) < rows)


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node, ``root`` being the smallest node of its group.

    ``links`` has the long columns ``a`` and ``b``. Alternating large and small
    stars: each node hands its larger neighbours, then its smaller ones, to the
    smallest it knows, until every group is a star around its smallest node.
    A node's neighbours are never gathered in one row.
    """
    scratch = Scratch(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    stars, before = scratch.store(stars, "stars"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        stars = scratch.store(small.filter("a <> b").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now

"""Writers: partitioned snapshots replaced one partition at a time, and full
table replacement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import path_exists


def partition_safe(value):
    """Partition values with ``/`` would create extra folders; use a space."""
    return F.regexp_replace(value.cast("string"), "/", " ")


def write_snapshot(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``key=value`` folders, replacing only the partitions present.

    Dynamic partition overwrite makes a rerun or a re-delivery of the same
    partitions idempotent while leaving every other partition untouched.
    """
    out = df
    for k in keys:
        if dict(df.dtypes)[k] == "string":
            out = out.withColumn(k, partition_safe(F.col(k)))
    # REBALANCE groups rows of a partition into few files; adaptive execution
    # splits a partition that is too large instead of sending it to one task.
    (
        out.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )


def merge_snapshot(
    df: DataFrame, path: str, partition: str, newest: Callable[[DataFrame], DataFrame] = DataFrame.distinct
) -> DataFrame:
    """Merge ``df`` into the partitions of ``path`` that it touches; return all stored rows.

    Rows already stored in those partitions stay unless ``newest``, applied to
    old and new rows together, drops them. Partitions are replaced only when
    the whole job has ended, so reading the ones to be replaced is safe.
    """
    spark, rows = df.sparkSession, df
    if path_exists(spark, path):
        touched = df.select(partition).distinct()
        stored = spark.read.schema(df.schema).parquet(path)
        rows = df.unionByName(stored.join(touched, stored[partition].eqNullSafe(touched[partition]), "left_semi"))
    write_snapshot(newest(rows), path, [partition])
    return spark.read.schema(df.schema).parquet(path)


def _turns(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and folder of every replacement of a table so far, oldest first."""
    if not path_exists(spark, f"{path}/current"):
        return []
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/current")
    names = [status.getPath().getName() for status in where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)]
    return sorted((int(number), folder) for number, _, folder in (name.partition("-") for name in names) if number.isdigit())


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the whole table at ``path`` and return it as stored.

    Two folders take turns: the new rows go to the one that isn't current, and an
    empty file then makes it the current one. A run that fails before that leaves
    the table as it was, and readers never meet a half-written one. A table being
    read may be replaced once, not twice.
    """
    spark = df.sparkSession
    turns = _turns(spark, path)
    number, last = turns[-1] if turns else (0, "b")
    folder = "a" if last == "b" else "b"
    df.write.mode("overwrite").parquet(f"{path}/{folder}")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/current/{number + 1}-{folder}")
    if not mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark):
        raise RuntimeError(f"another run has replaced {path} in the meantime")
    return stored_table(spark, path)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`replace_table` last stored at ``path``."""
    return spark.read.parquet(f"{path}/{_turns(spark, path)[-1][1]}")


def publish_snapshot(df: DataFrame, path: str, keys: list[str], version: str) -> None:
    """Write ``df`` as :func:`write_snapshot` does, by ``keys`` and ``version``, and list it as published once it is complete."""
    write_snapshot(df, f"{path}/rows", [*keys, version])
    write_snapshot(df.select(*keys, version).distinct().withColumn("published", F.lit(True)), f"{path}/published", [*keys, version])


def newest_published(spark: SparkSession, path: str, keys: list[str], version: str) -> DataFrame:
    """The rows of each key's newest published version."""
    newest = spark.read.parquet(f"{path}/published").groupBy(*keys).agg(F.max(version).alias(version))
    return spark.read.parquet(f"{path}/rows").join(newest, [*keys, version], "left_semi")

"""Adjusted goals kept current from arriving match-feed files.

Seasons are dealt into a fixed number of groups. Each micro-batch appends its
deliveries to a store partitioned by group, then recomputes the touched groups
from that store (newest delivery per match, completed matches only) and replaces
just those groups' output. The number of files so follows the batches and not
the seasons. Because the result of a season depends only on the set of
deliveries seen, arrival order, replays of a file and restarts from the
checkpoint change nothing, and no watermark can drop a late correction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.operators.matches import adjusted_goals, completed, current_matches
from matchday.session import work_dir
from matchday.sources.sinks import write_snapshot
from matchday.sources.tables import stream_source

OUTPUT_COLUMNS = ["id", "home_adj", "away_adj", "home_avg", "away_avg"]
GROUPS = 200
GROUP = "_SEASON_GROUP"


def _folder(state_dir: str, part: str) -> str:
    return os.path.join(state_dir, "season_groups", part)


def _apply_batch(spark: SparkSession, batch: DataFrame, deliveries: str, output: str) -> None:
    grouped = batch.withColumn(GROUP, F.pmod(F.xxhash64("_SEASON_ID"), F.lit(GROUPS)).cast("int"))
    touched = grouped.select(GROUP).distinct()
    groups = [row[GROUP] for row in touched.collect()]  # GROUPS numbers at most
    if not groups:
        return
    grouped.hint("rebalance", GROUP).write.mode("append").partitionBy(GROUP).parquet(deliveries)
    seen = spark.read.schema(grouped.schema).parquet(deliveries).filter(F.col(GROUP).isin(groups) & F.col("_SEASON_ID").isNotNull())
    adj = adjusted_goals(completed(current_matches(seen)), (GROUP,)).select(*OUTPUT_COLUMNS, GROUP)
    # A row without id marks each touched group, so one whose last result was withdrawn is replaced too.
    write_snapshot(adj.unionByName(touched, allowMissingColumns=True), output, [GROUP])


def start_adjusted_goals_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    file_pattern: str = "*",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over files landing in ``source``.

    ``state_dir`` holds the checkpoint, the delivery store and the output (see
    :func:`read_adjusted`); restarting with the same folder resumes.
    """
    schema = spark.read.format(fmt).option("pathGlobFilter", file_pattern).load(source).schema
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)
    deliveries = _folder(state_dir, "deliveries")
    output = _folder(state_dir, "adjusted")
    writer = stream.writeStream.foreachBatch(lambda df, _: _apply_batch(spark, df, deliveries, output)).option(
        "checkpointLocation", _folder(state_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_adjusted(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(_folder(state_dir, "adjusted")).filter("id is not null").select(*OUTPUT_COLUMNS)


def stream_adjusted_goals(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the landed match feed until it is drained and
    return the adjusted goals it maintains."""
    state = work_dir(spark, "stream_adjusted_goals")
    query = start_adjusted_goals_stream(spark, stream_source(root, "match_feed"), state)
    query.awaitTermination()
    return read_adjusted(spark, state)

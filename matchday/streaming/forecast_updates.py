"""Forecast refresh driven by newly published rating versions.

Rating snapshot files are read as a stream, whose state keeps the newest version
of each type. When a type gets new rows, its simulated competitions whose latest
season has a completed match newer than their last forecast are simulated again
from that version, and written under (competition, version), replacing that
version only. An older version that arrives late therefore changes no forecast,
and a batch that is replayed writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.operators import simulation
from matchday.plans import common, forecasts
from matchday.session import path_exists, work_dir
from matchday.sources.sinks import write_snapshot
from matchday.sources.tables import stream_source

COLUMNS = ["competition", "version", "team_id", "position", "p", "points"]


def _last_forecasts(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, store):
        return None
    return spark.read.parquet(store).groupBy("competition").agg(F.max("version").alias("last_forecast"))


def _apply_batch(spark: SparkSession, batch: DataFrame, root: str, store: str, trials: int, seed: int) -> None:
    for row in batch.collect():  # one row per type
        f = common.feeds(spark, root)
        known = (F.col("_TYPE") != row["type"]) | (F.col("_DATE_UNIX") <= row["version"])
        f.rating_snapshots, f.division_snapshots = f.rating_snapshots.filter(known), f.division_snapshots.filter(known)
        stale = forecasts.stale_forecasts(spark, root, row["type"], _last_forecasts(spark, store))
        comps = stale.select("competition")
        if comps.isEmpty():
            continue
        keys = ["competition"]
        fx = forecasts.rated_fixtures(f, comps)
        ranked = forecasts._league_trials(f, trials, seed, keys, fx)
        pos = simulation.position_distribution(ranked, keys, trials)
        exp = simulation.expected_table(ranked, keys).select("competition", "team_id", "points")
        out = pos.join(exp, ["competition", "team_id"]).withColumn("version", F.lit(row["version"]).cast("long"))
        write_snapshot(out.select(*COLUMNS), store, ["competition", "version"])


def start_forecast_updates(
    spark: SparkSession, root: str, state_dir: str, trials: int = forecasts.TRIALS, seed: int = forecasts.SEED
) -> StreamingQuery:
    """Stream ``rating_snapshots`` files under ``root``; forecasts land in ``<state_dir>/forecasts``."""
    source = stream_source(root, "rating_snapshots")
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    store = os.path.join(state_dir, "forecasts")
    newest = stream.groupBy(F.col("_TYPE").alias("type")).agg(F.max("_DATE_UNIX").alias("version"))
    return (
        newest.writeStream.outputMode("update").foreachBatch(lambda df, _: _apply_batch(spark, df, root, store, trials, seed))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def stream_forecast_updates(spark: SparkSession, root: str, trials: int = forecasts.TRIALS, seed: int = forecasts.SEED) -> DataFrame:
    """Drain the rating stream once and return the forecasts it refreshed."""
    state = work_dir(spark, "stream_forecast_updates")
    start_forecast_updates(spark, root, state, trials, seed).awaitTermination()
    store = os.path.join(state, "forecasts")
    if not path_exists(spark, store):
        return spark.createDataFrame([], "competition string, version long, team_id long, position int, p double, points double")
    return spark.read.parquet(store).select(*COLUMNS)

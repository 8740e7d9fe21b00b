"""Forecasts that follow newly published ratings."""

import os

from pyspark.sql import functions as F

from matchday.streaming.forecast_updates import start_forecast_updates


def test_late_versions_and_restarts_change_nothing(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "rating_snapshots.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    snapshots = spark.read.parquet(os.path.join(source, "rating_snapshots.parquet")).filter("_TYPE = 'International'")
    versions = sorted(row[0] for row in snapshots.select("_DATE_UNIX").distinct().collect())
    first, late, last = versions[0], versions[1], versions[-1]

    def run(version=None):
        if version:
            snapshots.filter(F.col("_DATE_UNIX") == version).coalesce(1).write.mode("append").parquet(str(tmp_path / "rating_snapshots.parquet"))
        start_forecast_updates(spark, str(tmp_path), str(tmp_path / "state"), trials=20).awaitTermination()
        rows = spark.read.parquet(str(tmp_path / "state" / "forecasts")).collect()
        return sorted(map(tuple, rows), key=str), {row["version"] for row in rows}

    assert run(first)[1] == {first}
    rows, labels = run(last)
    assert labels == {first, last}
    assert run(late) == (rows, labels)
    assert run() == (rows, labels)

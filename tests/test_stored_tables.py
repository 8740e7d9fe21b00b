"""Jobs that store their results, on small rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchday.operators import simulation
from matchday.plans import feeds, forecasts
from matchday.sources import  sinks


def match(id_, season=7, landed=1, status="complete", home=1, away=2, goals=(1, 0)):
    return {"id": id_, "homeID": home, "awayID": away, "roundID": 1, "status": status, "date_unix": 1_700_000_000 + id_, "no_home_away": 0,
            "homeGoalCount": goals[0], "awayGoalCount": goals[1], "homeGoals": ["10"] * goals[0], "awayGoals": ["20"] * goals[1],
            "goal_timings_recorded": 1, "card_timings_recorded": 1, "team_a_red_cards": 0, "team_b_red_cards": 0, "team_a_xg": 1.0, "team_b_xg": 0.5,
            "total_xg": 1.5, "_COUNTRY": "A", "_NAME": "League", "_YEAR": "2024", "_SEASON_ID": season, "_LANDED": datetime(2026, 1, landed)}


def test_odd_entrant_has_a_bye(spark):
    entrants = spark.createDataFrame([("cup", t, team) for t in range(20) for team in range(5)], "competition string, trial int, team_id long")
    none = spark.createDataFrame([], "competition string, home_id long, away_id long")
    ties = simulation.pair_entrants(entrants, none, ["competition"], 1)
    sides = ties.select("trial", F.explode(F.array("team_a", "team_b")).alias("team")).filter("team is not null")
    assert sides.distinct().count() == sides.count() == 100 and ties.filter("team_b is null").count() == 20


def test_zones_follow_the_league(spark):
    positions = spark.createDataFrame([("small", 1, 17, 0.25), ("small", 1, 1, 0.75), ("large", 2, 17, 1.0)], "competition string, team_id long, position int, p double")
    zones = spark.createDataFrame([("small", "relegation", 17, 1.0), ("small", "title", 1, 1.0), ("large", "relegation", 20, 1.0)],
                                  "competition string, zone string, position int, weight double")
    rows = {r["team_id"]: r for r in simulation.zone_probabilities(positions, zones, ["competition"], forecasts.ZONES).collect()}
    assert (rows[1]["relegation"], rows[1]["title"], rows[2]["relegation"]) == (0.25, 0.75, 0.0)


def test_replaced_table_survives_a_failed_run(spark, tmp_path):
    path = str(tmp_path / "table")
    assert [row["n"] for row in sinks.replace_table(spark.range(1).select(F.lit(1).alias("n")), path).collect()] == [1]
    with pytest.raises(Exception):
        sinks.replace_table(spark.range(1).select(F.raise_error(F.lit("broken for the test")).cast("int").alias("n")), path)
    assert [row["n"] for row in sinks.stored_table(spark, path).collect()] == [1]
    # The new rows may come from the old ones.
    for n in (2, 3, 4):
        assert sinks.replace_table(sinks.stored_table(spark, path).select((F.col("n") + 1).alias("n")), path).first()["n"] == n
    assert sorted(p.name for p in (tmp_path / "table").iterdir() if p.is_dir()) == ["a", "b", "current"]


def test_boards_read_the_newest_complete_version(spark, tmp_path):
    path, schema = str(tmp_path / "store"), "competition string, p double, _DATE_UNIX long"
    for rows in ([("A", 0.1, 1), ("B", 0.2, 1)], [("A", 0.3, 2)], [("A", 0.4, 1)]):
        sinks.publish_snapshot(spark.createDataFrame(rows, schema), path, ["competition"], "_DATE_UNIX")
    # A version whose writing broke off was never published.
    sinks.write_snapshot(spark.createDataFrame([("B", 0.9, 3)], schema), f"{path}/rows", ["competition", "_DATE_UNIX"])
    assert sorted(row["p"] for row in sinks.newest_published(spark, path, ["competition"], "_DATE_UNIX").collect()) == [0.2, 0.3]

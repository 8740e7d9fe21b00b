"""Cup forecasts: format documents, ties with played legs, and whole cups on landed tables."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from matchday.operators import simulation, standings
from matchday.plans import common

TRIALS = 40


def test_scheduled_ties_follow_the_first_host(spark):
    rows = [("C", 2, 200, 9, 5, None, None), ("C", 1, 100, 5, 9, 2, 1), ("C", 3, 100, 7, 8, 0, 0)]
    matches = spark.createDataFrame(rows, "competition string, id long, date_unix long, home_id long, away_id long, home_goals long, away_goals long")
    got = {tuple(r) for r in simulation.scheduled_ties(matches, ["competition"]).collect()}
    assert got == {("C", 5, 9, 2, 1, None, None), ("C", 7, 8, 0, 0, None, None)}


def test_played_legs_decide_a_tie(spark):
    schema = ("competition string, trial int, team_a long, team_b long, legs int, a1 long, b1 long, a2 long, b2 long, known_winner long, "
              "a_home_rate double, b_away_rate double, b_home_rate double, a_away_rate double")
    rates = (1.4, 1.1, 1.4, 1.1)
    rows = []
    for trial in range(1, 201):
        rows += [
            ("two legs", trial, 1, 2, 2, 0, 1, 3, 1, None, *rates),
            ("penalties seen later", trial, 1, 2, 2, 1, 1, 1, 1, 2, *rates),
            ("penalties unseen", trial, 1, 2, 1, 1, 1, None, None, None, *rates),
            ("ten behind", trial, 1, 2, 2, 0, 30, None, None, None, *rates),
            ("no opponent", trial, 1, None, 2, None, None, None, None, None, 1.4, None, None, 1.1),
        ]
    ties = spark.createDataFrame(rows, schema)
    chances = simulation.tie_chances(ties.drop("trial").distinct(), ["competition"])
    won = simulation.tie_winners(ties.select("competition", "trial", "team_a", "team_b"), chances, ["competition"], 3)
    share = {r[0]: r[1] for r in won.groupBy("competition").agg(F.avg((F.col("winner") == 1).cast("double"))).collect()}
    assert (share["two legs"], share["penalties seen later"], share["ten behind"], share["no opponent"]) == (1, 0, 0, 1)
    assert 0.3 < share["penalties unseen"] < 0.7
    assert won.filter("competition = 'penalties unseen' and p <> 0.5").isEmpty()


def test_chances_of_a_pairing_equal_sums_over_scores(spark):
    schema = ("competition string, team_a long, team_b long, legs int, a1 long, b1 long, a2 long, b2 long, known_winner long, "
              "a_home_rate double, b_away_rate double, b_home_rate double, a_away_rate double")
    rows = [("one leg", 1, 2, 1, None, None, None, None, None, 1.7, 0.9, 1.3, 1.1), ("two legs", 1, 2, 2, None, None, None, None, None, 1.7, 0.9, 1.3, 1.1),
            ("one behind", 1, 2, 2, 0, 1, None, None, None, 1.7, 0.9, 1.3, 1.1)]
    found = {r["competition"]: r["p"] for r in simulation.tie_chances(spark.createDataFrame(rows, schema), ["competition"]).collect()}

    def lead(a, b, ahead=0):
        chance = [[math.exp(-a - b) * a**i * b**j / math.factorial(i) / math.factorial(j) for j in range(40)] for i in range(40)]
        return [sum(chance[i][j] for i in range(40) for j in range(40) if sign(i + ahead - j)) for sign in (lambda d: d > 0, lambda d: d == 0)]

    def p(legs, extra):
        return legs[0] + legs[1] * (extra[0] + extra[1] / 2)

    assert found["one leg"] == pytest.approx(p(lead(1.7, 0.9), lead(1.7 / 3, 0.3)))
    assert found["two legs"] == pytest.approx(p(lead(1.7 + 1.1, 0.9 + 1.3), lead(1.1 / 3, 1.3 / 3)))
    assert found["one behind"] == pytest.approx(p(lead(1.1, 1.3, -1), lead(1.1 / 3, 1.3 / 3)))


def test_draws_follow_the_rate(spark):
    rates = spark.createDataFrame([("C", i, rate, 0.2) for i, rate in enumerate([0.2, 1.5, 60.0])], "competition string, id long, home_rate double, away_rate double")
    got = simulation.scenario_scores(rates, 20000, 1).groupBy("home_rate").agg(F.avg("home_goals"), F.variance("home_goals")).collect()
    for rate, mean, variance in got:
        assert mean == pytest.approx(rate, rel=0.05) and variance == pytest.approx(rate, rel=0.08)


def test_trials_take_little_space_when_stored(spark, tmp_path):
    played = spark.range(300).select(F.lit("C").alias("competition"), "id", F.lit(2).alias("home_goals"))
    simulation.expand_trials(played, 10000).select("id", "trial", "home_goals").write.parquet(str(tmp_path / "scores"))
    stored = sum(file.stat().st_size for file in (tmp_path / "scores").glob("*.parquet"))
    assert spark.read.parquet(str(tmp_path / "scores")).distinct().count() == 3_000_000
    assert stored < 0.8 * 3_000_000


def broadcast_by_trial(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "trial" in line]


def test_listed_meetings_give_the_same_mini_table(spark):
    rows = [("C", 1, 2, 2, 0), ("C", 2, 3, 1, 0), ("C", 3, 1, 3, 1), ("C", 4, 1, 0, 0), ("C", 2, 4, 1, 1), ("C", 3, 4, 2, 2)]
    played = spark.createDataFrame(rows, "competition string, home_id long, away_id long, home_goals long, away_goals long")
    teams = spark.createDataFrame([("C", team) for team in range(1, 6)], "competition string, team_id long")
    drawn = played.limit(0).withColumn("trial", F.lit(1))
    keys, mini = ["competition", "trial"], ["team_id", "h2h_points", "h2h_goal_difference", "h2h_scored"]
    table = simulation.trial_tables(played, drawn, teams, ["competition"], 1, meetings=True)
    named = played.withColumn("trial", F.lit(1)).toDF("competition", "homeID", "awayID", "homeGoalCount", "awayGoalCount", "trial")
    expected = {tuple(r) for r in standings.head_to_head(named, table, keys).select(*mini).collect()}
    got = {tuple(r) for r in standings.level_meetings(table, keys).select(*mini).collect()}
    assert len(expected) == 3 and got == expected | {(4, 0, 0, 0), (5, 0, 0, 0)}

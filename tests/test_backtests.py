"""As-of ratings against a search of all versions, and backtests on hand-worked rows."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from matchday.operators import backtests, ratings


def test_newest_complete_version_equals_a_search(spark):
    rng = random.Random(5)
    versions = {"Club": range(100, 200, 10), "International": range(100, 200, 15)}
    teams = {(kind, v, t): rng.random() for kind in versions for v in versions[kind] for t in "abcd" if rng.random() < 0.7}
    divisions = {(kind, v, d): rng.random() for kind in versions for v in versions[kind] for d in "XY" if rng.random() < 0.8}
    events = [(i, rng.randrange(90, 210), rng.choice(["Club", "Club", "International"]), rng.choice(["Club", "International"]), rng.choice("XYZ"), *rng.choices("abcde", k=2))
              for i in range(400)]
    rated = spark.createDataFrame([(*key, x, -x) for key, x in teams.items()] * 2, "_TYPE string, _DATE_UNIX long, id string, offence double, defence double")
    levels = spark.createDataFrame([(*key, x, None) for key, x in divisions.items()] * 2, "_TYPE string, _DATE_UNIX long, division string, avg_goal double, home_adv double")
    asked = spark.createDataFrame(events, "id long, t long, team_type string, league_type string, division string, home_sid string, away_sid string")
    for strict in (True, False):
        expected = {}
        for i, t, kind, league, division, home, away in events:
            held = [v for v in versions[kind] if (v < t or v == t and not strict) and (league, v, division) in divisions and {(kind, v, home), (kind, v, away)} <= teams.keys()]
            if held:
                v = max(held)
                expected[i] = (v, teams[kind, v, home], teams[kind, v, away], divisions[league, v, division])
        found = ratings.as_of_ratings(asked, rated, levels, strict).collect()
        assert len(found) == len(expected) > 50
        assert {r["id"]: (r["version"], r["home_offence"], r["away_offence"], r["avg_goal"]) for r in found} == expected


def moment(seconds):
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)


def test_results_are_linked_to_the_nearest_match(spark):
    day, noon = 86400, 1_700_000_000
    fixtures = spark.createDataFrame(
        [(1, 1, 2, moment(noon)), (2, 1, 2, moment(noon + 3 * day)), (3, 2, 1, moment(noon)), (4, 5, 6, moment(noon)), (5, 7, 8, moment(noon))],
        "id long, home long, away long, kick_off timestamp")
    matches = spark.createDataFrame(
        [(12, 1, 2, noon - 60, "complete", 1, 0), (11, 1, 2, noon + 60, "complete", 2, 0), (13, 1, 2, noon + 4 * day, "complete", 0, 0), (14, 2, 1, noon + day + 1, "complete", 0, 0),
         (15, 5, 6, noon, "incomplete", 0, 0), (16, 7, 8, noon - day, "complete", 3, 3)],
        "match_id long, home long, away long, date_unix long, status string, homeGoalCount long, awayGoalCount long")
    scores = spark.createDataFrame([(1, 2, 0), (2, 1, 0), (4, 0, 0)], "id long, home_score long, away_score long")
    found = {r["id"]: (r["match_id"], r["finding"]) for r in backtests.reconciled(fixtures, matches, scores).collect()}
    assert found == {1: (11, "equal"), 2: (13, "different"), 3: (None, "unlinked"), 4: (15, "missing"), 5: (16, "missing")}


def test_probability_scores(spark):
    rows = [("L", 1.0, 1.0, 2, 1, 2.0, 4.0, 4.0), ("L", 1.0, 1.0, 0, 0, 2.0, 4.0, 4.0), ("L", 1.0, 1.0, 0, 1, 1.0, 4.0, 4.0), ("M", 1.0, 1.0, 0, 1, float("inf"), 4.0, 4.0)]
    found = backtests.probability_scores(spark.createDataFrame(
        rows, "_NAME string, home_exp double, away_exp double, homeGoalCount long, awayGoalCount long, odds_ft_1 double, odds_ft_x double, odds_ft_2 double")).collect()
    assert [(r["_NAME"], r["matches"]) for r in found] == [("L", 2)]
    assert found[0]["market_log_loss"] == pytest.approx((math.log(2) + math.log(4)) / 2)
    assert found[0]["market_brier"] == pytest.approx((0.25 + 2 * 0.0625 + 0.25 + 0.5625 + 0.0625) / 2)


def test_value_by_lead_time(spark):
    offers = spark.createDataFrame(
        [(1, 100, 2, [3.0, None, 2.0]), (1, 200, 0, [2.5, 5.0, None]), (2, 100, 2, [4.0, None, None])], "id long, t long, days_before int, prices array<double>")
    chances = spark.createDataFrame([(1, 100, 0.5, 0.2, 0.3), (1, 200, 0.5, 0.3, 0.2), (2, 100, 0.3, 0.3, 0.4)], "id long, t long, win double, draw double, loss double")
    scores = spark.createDataFrame([(1, 1, 0)], "id long, home_score long, away_score long")
    found = {r["days_before"]: tuple(r)[1:] for r in backtests.value_by_lead_time(offers, chances, scores).collect()}
    assert found[2] == pytest.approx((2, (3.0 / 2.5 - 1) / 2, 1, 2.0))
    assert found[0] == pytest.approx((2, 0.0, 2, (1.5 - 1) / 2))


def test_best_prices_of_a_capture(spark):
    line = "struct<status:string,condition:string,combinations:array<struct<str:string,currentOdds:double>>>"
    pools = [("HAD", [("AVAILABLE", None, [("H", 1.5), ("H", 1.7), ("D", 1.0), ("A", float("nan"))]), ("SUSPENDED", None, [("A", 9.0)])]), ("HDC", [("AVAILABLE", "0", [("A", 3.0)])]), ("HAD", None)]
    rows = [(1, moment(1000), moment(1000 + 86400 + 5), "PREEVENT", pools)] * 2 + [(2, moment(1000), moment(1000), "PREEVENT", None), (3, moment(1000), moment(0), "INPLAY", pools)]
    captures = spark.createDataFrame(rows, f"id long, _TIMESTAMP timestamp, kickOffTime timestamp, status string, foPools array<struct<oddsType:string,lines:array<{line}>>>")
    found = {r["id"]: r for r in backtests.match_prices(captures).withColumn("n", F.lit(1)).collect()}
    assert found.keys() == {1, 2} and found[1]["days_before"] == 1 and found[1]["prices"] == [1.7, None, None]

"""Worked cases that follow from the formulas, on rows built here."""

import pytest
from pyspark.sql import functions as F

from matchday.functions.names import fold_accents
from matchday.functions.poisson import with_outcome_probabilities, with_power_rating
from matchday.operators import  matches, ratings, standings

MATCH = ("id long, homeID long, awayID long, homeGoalCount long, awayGoalCount long, homeGoals array<string>, "
         "awayGoals array<string>, goal_timings_recorded long, card_timings_recorded long, team_a_red_cards long, "
         "team_b_red_cards long, team_a_xg double, team_b_xg double, total_xg double, _COUNTRY string, _NAME string, "
         "_YEAR string, _SEASON_ID long")


def _match(i, hg, ag, home, away, times, cards, reds=(0, 0), xg=(0.0, 0.0)):
    return (i, 1, 2, hg, ag, home, away, times, cards, reds[0], reds[1], xg[0], xg[1], xg[0] + xg[1], "C", "L", "2026", 1)


def test_adjusted_goal_cases(spark):
    rows = [
        _match(1, 3, 0, ["10", "80", "90+2"], [], 1, 0),
        _match(2, 1, 0, ["45"], [], 1, 1, reds=(0, 1)),
        _match(3, 2, 1, None, None, 0, 1, reds=(0, 1)),
        _match(4, 2, 0, None, None, 0, 0, xg=(1.5, 0.0)),
        _match(5, 1, 0, [], [], 1, 0),
        _match(6, 2, 1, ["10", "80"], ["80"], 1, 0),
        _match(7, 1, 1, ["None"], ["20"], 1, 0),
    ]
    got = {r["id"]: r for r in matches.adjusted_goals(spark.createDataFrame(rows, MATCH)).collect()}
    assert got[1]["home_adj"] == pytest.approx(2.34)
    assert got[2]["home_adj"] == pytest.approx(0.945)
    assert (got[3]["home_adj"], got[3]["away_adj"]) == (pytest.approx(1.8), pytest.approx(1.0))
    assert got[4]["home_avg"] == pytest.approx(1.7655)
    assert (got[5]["home_adj"], got[5]["away_adj"]) == (0.0, 0.0)
    assert (got[6]["home_adj"], got[6]["away_adj"]) == (pytest.approx(2.08), pytest.approx(1.04))
    assert (got[7]["home_adj"], got[7]["away_adj"]) == (1.0, 1.0)


def test_goal_order_and_running_score(spark):
    rows = [_match(1, 3, 2, ["90+2", "90+10", "x"], ["90+2", "5"], 1, 0)]
    ev = matches.goal_events(spark.createDataFrame(rows, MATCH)).orderBy("ordinal").collect()
    assert [(e["side"], e["minute_text"]) for e in ev] == [
        ("away", "5"), ("home", "90+10"), ("away", "90+2"), ("home", "90+2")]
    assert [(e["home_score"], e["away_score"], e["lead"]) for e in ev] == [(0, 1, 1), (1, 1, 0), (1, 2, 1), (2, 2, 0)]


@pytest.mark.parametrize(
    "home,away,line,expected",
    [(1.37, 1.37, "0", (0.371975, 0.256051, 0.371975)),
     (1.5, 1.0, "0", (0.487932, 0.259870, 0.252198)),
     (1.5, 1.0, "-0.5/-1", (0.367067, 0.120865, 0.512068)),
     (None, 1.0, "0", (None, None, None))],
)
def test_outcome_probabilities(spark, home, away, line, expected):
    df = spark.createDataFrame([(home, away, line)], "h double, a double, q string")
    r = with_outcome_probabilities(df, F.col("h"), F.col("a"), F.col("q")).first()
    for got, want in zip((r["win"], r["draw"], r["loss"]), expected):
        assert got == (None if want is None else pytest.approx(want, abs=1e-6))


def test_power_rating_cases(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.35, -0.35)], "offence double, defence double")
    got = [round(r["rating"], 2) for r in with_power_rating(df).collect()]
    assert got == [45.73, 61.73]


def test_as_of_boundaries(spark):
    snaps = spark.createDataFrame([("a", 0.1, 0.1, "Club", v) for v in (100, 200)] + [("b", 0.2, 0.2, "Club", v) for v in (100, 200)],
                                  "id string, offence double, defence double, _TYPE string, _DATE_UNIX long")
    divs = spark.createDataFrame([("D", 1.3, 0.2, "Club", v) for v in (100, 200)],
                                 "division string, avg_goal double, home_adv double, _TYPE string, _DATE_UNIX long")
    ev = spark.createDataFrame([(1, 200, "Club", "Club", "D", "a", "b")],
                               "id long, t long, team_type string, league_type string, division string, home_sid string, away_sid string")
    assert ratings.as_of_ratings(ev, snaps, divs, strict=True).first()["version"] == 100
    assert ratings.as_of_ratings(ev, snaps, divs, strict=False).first()["version"] == 200
    missing = snaps.filter(~((F.col("id") == "b") & (F.col("_DATE_UNIX") == 200)))
    assert ratings.as_of_ratings(ev, missing, divs, strict=False).first()["version"] == 100


def test_versions_are_searched_once_per_event(spark):
    snaps = spark.createDataFrame([("a", 0.1, 0.1, "Club", 100)], "id string, offence double, defence double, _TYPE string, _DATE_UNIX long")
    divs = spark.createDataFrame([("D", 1.3, 0.2, "Club", 100)], "division string, avg_goal double, home_adv double, _TYPE string, _DATE_UNIX long")
    ev = spark.createDataFrame([(1, 200, "Club", "Club", "D", "a", "a")],
                               "id long, t long, team_type string, league_type string, division string, home_sid string, away_sid string")
    plan = ratings.as_of_ratings(ev, snaps, divs, strict=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(versions") == 1


def test_fold_names(spark):
    df = spark.createDataFrame([("Atlético",), ("Stabæk",), ("São Paulo",)], "n string")
    assert [r[0] for r in df.select(fold_accents(F.col("n"))).collect()] == ["Atletico", "Stabaek", "São Paulo"]


def test_head_to_head_ranking(spark):
    rows = [(1, 10, 11, 1, 0), (1, 11, 12, 5, 0), (1, 12, 10, 0, 0), (1, 12, 11, 0, 0)]
    m = spark.createDataFrame(rows, "_SEASON_ID long, homeID long, awayID long, homeGoalCount long, awayGoalCount long")
    keys = ["_SEASON_ID"]
    table = standings.standings(m, keys)
    plain = {r["team_id"]: r["position"] for r in standings.rank_standings(table, keys).collect()}
    h2h = {r["team_id"]: r["position"] for r in standings.rank_standings(table, keys, standings.head_to_head(m, table, keys)).collect()}
    assert plain == {11: 1, 10: 2, 12: 3}
    assert h2h == {10: 1, 11: 2, 12: 3}
    sums = table.agg(F.sum("scored"), F.sum("conceded"), F.sum("wins"), F.sum("losses")).first()
    assert sums[0] == sums[1] and sums[2] == sums[3]

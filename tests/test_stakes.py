"""Stakes of fixtures against counting over all trials."""

import random

import pytest

from matchday.operators import stakes

TRIALS = 150


def test_stakes_equal_counts_over_trials(spark):
    rng = random.Random(8)
    scores = [("L", 1, 10, 11, t, rng.randrange(3), rng.randrange(3)) for t in range(1, TRIALS + 1)] + [("L", 2, 12, 10, t, 1, 0) for t in range(1, TRIALS + 1)]
    places = {t: rng.sample([10, 11, 12], 3) for t in range(1, TRIALS + 1)}
    weights = {("title", 1): 1.0, ("relegation", 3): 1.0, ("relegation", 2): 0.5, ("far", 9): 1.0}
    simulated = spark.createDataFrame(scores, "competition string, id long, home_id long, away_id long, trial int, home_goals int, away_goals int")
    ranked = spark.createDataFrame([("L", team, t, i + 1) for t, teams in places.items() for i, team in enumerate(teams)], "competition string, team_id long, trial int, position int")
    zones = spark.createDataFrame([("L", zone, place, weight) for (zone, place), weight in weights.items()], "competition string, zone string, position int, weight double")
    found = {(r["id"], r["team_id"], r["zone"]): tuple(r)[3:] for r in stakes.fixture_stakes(simulated, ranked, zones, TRIALS).collect()}
    assert len(found) == 2 * 2 * 3

    def mean(team, zone, trials):
        values = [weights.get((zone, places[t].index(team) + 1), 0.0) for t in trials]
        return sum(values) / len(values) if values else None

    for (id_, team, zone), chances in found.items():
        lead = {t: home - away for _, i, _, _, t, home, away in scores if i == id_}
        wanted = [mean(team, zone, places)] + [mean(team, zone, [t for t, d in lead.items() if (d > 0) - (d < 0) == sign]) for sign in (1, 0, -1)]
        assert chances == pytest.approx(tuple(wanted))

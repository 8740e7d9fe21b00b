"""How much a fixture decides, from sets of simulated trials.

Trials are bits, 64 to a number. Each fixture has the set of trials in which it ends
in a home win, a draw and an away win, and each team the sets in which it ends up in
each zone. Chances after an outcome are the sizes of their intersections, so no row
stands for a fixture, a trial and a team together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


def _bit() -> Column:
    return F.expr(f"shiftleft(1L, (trial - 1) % {BITS})")


def _block() -> Column:
    return F.floor((F.col("trial") - 1) / BITS).cast("int").alias("block")


def outcome_sets(simulated: DataFrame) -> DataFrame:
    """``competition, id, home_id, away_id, outcomes``: per block of trials the ``home``, ``draw`` and ``away`` bits."""
    lead = F.signum((F.col("home_goals") - F.col("away_goals")).cast("double"))
    bits = [F.bit_or(F.when(lead == sign, _bit()).otherwise(F.lit(0).cast("long"))).alias(name) for name, sign in (("home", 1), ("draw", 0), ("away", -1))]
    keys = ["competition", "id", "home_id", "away_id"]
    return simulated.groupBy(*keys, _block()).agg(*bits).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("block", "home", "draw", "away"))).alias("outcomes"))


def zone_sets(ranked: DataFrame, zones: DataFrame, trials: int) -> DataFrame:
    """``competition, team_id, zone, weight, inside``: the bits of the trials that end in a place of that zone and weight."""
    keys = ["competition", "team_id", "zone", "weight"]
    blocks = ranked.join(zones, ["competition", "position"]).groupBy(*keys, _block()).agg(F.bit_or(_bit()).alias("bits"))
    found = blocks.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("found"))
    every = F.sequence(F.lit(0), F.lit((trials - 1) // BITS))
    return found.select(*keys, F.transform(every, lambda block: F.coalesce(F.element_at("found", block), F.lit(0).cast("long"))).alias("inside"))


def fixture_stakes(simulated: DataFrame, ranked: DataFrame, zones: DataFrame, trials: int) -> DataFrame:
    """``id, team_id, zone, p, p_home, p_draw, p_away`` of both teams of every simulated fixture.

    ``simulated`` has every fixture's score per trial, ``ranked`` every team's final
    ``position`` per trial, and ``zones`` the ``weight`` of places. ``p`` is the mean
    weight over all trials, the others over trials with that outcome; null if there is none.
    """
    names = zones.select("competition", "zone").distinct()
    rows = outcome_sets(simulated).join(names, "competition").select(
        "competition", "id", "zone", "outcomes", F.explode(F.array("home_id", "away_id")).alias("team_id"))
    met = rows.join(zone_sets(ranked, zones, trials), ["competition", "team_id", "zone"], "left")

    def size(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda n, b: n + F.bit_count(b))

    def common(outcome: str) -> Column:
        return size(F.zip_with("outcomes", "inside", lambda o, i: o[outcome].bitwiseAND(i)))

    weight = F.coalesce("weight", F.lit(0.0))
    chances = [F.sum(weight * F.coalesce(size(F.col("inside")), F.lit(0)) / trials).alias("p")]
    for outcome in ("home", "draw", "away"):
        times = size(F.transform("outcomes", lambda o: o[outcome]))
        chances.append(F.sum(F.when(times > 0, weight * F.coalesce(common(outcome), F.lit(0)) / times)).alias(f"p_{outcome}"))
    return met.groupBy("id", "team_id", "zone").agg(*chances)

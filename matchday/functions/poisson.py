"""Match outcome probabilities from two independent Poisson scoring rates.

Goals 0 to 4 take their own Poisson mass and a sixth bucket takes the whole
remaining tail, so each side has six outcomes and a match 36 cells. A
handicap string such as ``-0.5/-1`` holds one or more ``/``-separated lines;
each line is added to the home goals and the three results are averaged over
the lines.

Everything is native Column arithmetic in staged projections: per-side goal
masses, then the distribution of the goal difference (11 values), then one
short sum per line. Each stage references the previous one's columns, so the
optimizer keeps the stages apart instead of inlining the 36-cell grid into
every line.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GOALS = 5  # buckets 0..4 carry their own mass, bucket 5 carries the tail
DIFFS = list(range(-MAX_GOALS, MAX_GOALS + 1))


def goal_distribution(rate: Column) -> list[Column]:
    """Six columns: P(0)..P(4) of Poisson(rate), then the remaining tail."""
    head = [
        F.exp(-rate) * F.pow(rate, F.lit(float(k))) / F.lit(float(math.factorial(k)))
        for k in range(MAX_GOALS)
    ]
    total = F.lit(0.0)
    for p in head:
        total = total + p
    return head + [F.lit(1.0) - total]


def handicap_parts(handicap: Column) -> Column:
    """The ``/``-separated lines of a handicap string as an array of doubles.

    A part that is not a number becomes null instead of raising.
    """
    return F.transform(F.split(handicap, "/"), lambda p: p.try_cast("double"))


def with_outcome_probabilities(
    df: DataFrame,
    home_rate: Column,
    away_rate: Column,
    handicap: Column,
    names: tuple[str, str, str] = ("win", "draw", "loss"),
) -> DataFrame:
    """Add home ``win``, ``draw`` and ``loss`` probabilities to ``df``.

    Any null argument gives three nulls. A line that is not a number puts the
    whole grid into ``draw``, because neither side can be ahead of it.
    """
    tag = uuid.uuid4().hex[:8]
    ph = [f"_ph{k}_{tag}" for k in range(MAX_GOALS + 1)]
    pa = [f"_pa{k}_{tag}" for k in range(MAX_GOALS + 1)]
    pd = {d: f"_pd{d + MAX_GOALS}_{tag}" for d in DIFFS}
    hc = f"_hc_{tag}"
    base = df.columns

    staged = df.select(
        "*",
        *[c.alias(n) for c, n in zip(goal_distribution(home_rate), ph)],
        *[c.alias(n) for c, n in zip(goal_distribution(away_rate), pa)],
        handicap.alias(hc),
    )
    cells: dict[int, Column] = {}
    for i in range(MAX_GOALS + 1):
        for j in range(MAX_GOALS + 1):
            term = F.col(ph[i]) * F.col(pa[j])
            cells[i - j] = term if (i - j) not in cells else cells[i - j] + term
    staged = staged.select(*base, hc, *[cells[d].alias(pd[d]) for d in DIFFS])

    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("d"), F.lit(0.0).alias("l"))

    def add_line(acc: Column, q: Column) -> Column:
        win = F.lit(0.0)
        draw = F.lit(0.0)
        loss = F.lit(0.0)
        for d in DIFFS:
            p = F.col(pd[d])
            ahead = F.lit(float(d)) + q
            win = win + F.when(ahead > 0, p).otherwise(F.lit(0.0))
            loss = loss + F.when(ahead < 0, p).otherwise(F.lit(0.0))
            draw = draw + F.when((ahead > 0) | (ahead < 0), F.lit(0.0)).otherwise(p)
        return F.struct((acc["w"] + win).alias("w"), (acc["d"] + draw).alias("d"), (acc["l"] + loss).alias("l"))

    parts = handicap_parts(F.col(hc))
    totals = f"_tot_{tag}"
    staged = staged.select(
        *base,
        F.size(parts).cast("double").alias(f"_n_{tag}"),
        F.aggregate(parts, zero, add_line).alias(totals),
        F.col(pd[0]).isNotNull().alias(f"_ok_{tag}"),
    )
    n = F.col(f"_n_{tag}")
    ok = F.col(f"_ok_{tag}") & F.col(totals).isNotNull()
    null = F.lit(None).cast("double")
    win, draw, loss = names
    return staged.select(
        *base,
        F.when(ok, F.col(totals)["w"] / n).otherwise(null).alias(win),
        F.when(ok, F.col(totals)["d"] / n).otherwise(null).alias(draw),
        F.when(ok, F.col(totals)["l"] / n).otherwise(null).alias(loss),
    )


def scoring_rate(base: Column, floor: float = 0.2) -> Column:
    """``max(base, floor)`` that stays null when ``base`` is null.

    ``greatest`` skips nulls, which would turn a missing rating into the floor.
    """
    return F.when(base.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(base, F.lit(floor)))


# Goals per side of an average match, the base of the power rating's rates.
BASE_GOALS = 1.37


def with_power_rating(df: DataFrame, offence: str = "offence", defence: str = "defence", floor: float = 0.2) -> DataFrame:
    """Add ``offence_rate``, ``defence_rate`` and the 0-100 power ``rating``.

    The rating is the expected share of league points against an average
    side: ``100 * (3 * win + draw) / 3`` at rates ``max(1.37 + offence, 0.2)``
    and ``max(1.37 + defence, 0.2)`` with no handicap.
    """
    rated = df.withColumn("offence_rate", scoring_rate(F.col(offence) + F.lit(BASE_GOALS), floor)).withColumn(
        "defence_rate", scoring_rate(F.col(defence) + F.lit(BASE_GOALS), floor)
    )
    probs = with_outcome_probabilities(
        rated, F.col("offence_rate"), F.col("defence_rate"), F.lit("0"), ("_w", "_d", "_l")
    )
    return probs.withColumn("rating", (F.col("_w") * 3 + F.col("_d")) / 3 * 100).drop("_w", "_d", "_l")

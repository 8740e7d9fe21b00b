"""Season and cup simulation as table operators.

Every random draw is a hash of (seed, competition, fixture, trial, side,
phase) turned into a uniform, so results do not depend on partitioning and a
seed reproduces them exactly. Trials are rows: a fixture is first split into
trial blocks that are spread over the cluster, then each block is exploded
into its trials inside the task, so no cross join and no single task ever
holds a whole competition's trials. Played matches are aggregated once and
added to every trial instead of being copied into each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.poisson import scoring_rate
from matchday.operators.standings import rank_order

RATE_FLOOR = 0.2
TRIAL_BLOCK = 500


def uniform(*parts: Column) -> Column:
    """A uniform in (0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(*parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def poisson_cdf(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... goals, built once per fixture.

    The list is as long as the rate needs: what lies beyond it is less likely
    than the smallest step between two uniforms.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 12).cast("int")
    first = F.exp(-rate)
    start = F.struct(F.array(first).alias("c"), first.alias("p"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda a, k: F.struct(
        F.array_append(a["c"], F.element_at(a["c"], -1) + a["p"] * rate / k).alias("c"), (a["p"] * rate / k).alias("p")))["c"]


def draw(cdf: Column, u: Column) -> Column:
    """Inverse-CDF draw: the number of cumulative masses below ``u``.

    Most draws are low, so the first masses are compared one by one.
    """
    low = F.when(u <= F.get(cdf, F.lit(0)), 0)
    for goals in range(1, 8):
        low = low.when(u <= F.get(cdf, F.lit(goals)), goals)
    return low.otherwise(F.size(F.filter(cdf, lambda c: c < u))).cast("int")


def with_rates(fixtures: DataFrame, teams: DataFrame, factors: DataFrame, floor: float = RATE_FLOOR) -> DataFrame:
    """Add floored home and away scoring rates; fixtures lacking a rating drop out.

    ``fixtures`` has ``competition, home_id, away_id``; ``teams`` has
    ``competition, team_id, offence, defence``; ``factors`` has
    ``competition, avg_goal, home_adv`` (a null home advantage counts as 0).
    """
    home = teams.select("competition", F.col("team_id").alias("home_id"), F.col("offence").alias("_ho"), F.col("defence").alias("_hd"))
    away = teams.select("competition", F.col("team_id").alias("away_id"), F.col("offence").alias("_ao"), F.col("defence").alias("_ad"))
    fac = factors.select("competition", "avg_goal", F.coalesce("home_adv", F.lit(0.0)).alias("_adv"))
    joined = fixtures.join(home, ["competition", "home_id"]).join(away, ["competition", "away_id"]).join(fac, "competition")
    adv = F.col("_adv") * F.coalesce(F.col("h"), F.lit(1)) if "h" in fixtures.columns else F.col("_adv")
    return joined.withColumn(
        "home_rate", scoring_rate(F.col("avg_goal") + adv + F.col("_ho") + F.col("_ad"), floor)
    ).withColumn(
        "away_rate", scoring_rate(F.col("avg_goal") - adv + F.col("_ao") + F.col("_hd"), floor)
    ).drop("_ho", "_hd", "_ao", "_ad", "_adv", "avg_goal")


def expand_trials(df: DataFrame, trials: int, parts: int | None = None) -> DataFrame:
    """One row per input row and trial 1..trials, spread evenly over tasks.

    Rows are first dealt over the cluster, once per block of trials, and each is
    exploded where it lands: the shuffle carries rows times blocks, never rows
    times trials. A task has all rows of one block before the next, so the same
    trials come again and again and take little space when stored. With ``parts``
    the rows are placed as :func:`in_blocks` does.
    """
    return _explode_trials(_deal_blocks(df, trials, parts), trials, parts)


def in_blocks(df: DataFrame, parts: int) -> DataFrame:
    """Rows of trials with their ``_block``, all of a competition and block in one of ``parts`` partitions.

    Tables placed alike are joined, grouped and ranked by competition, block and
    trial without another shuffle.
    """
    return df.withColumn("_block", F.floor((F.col("trial") - 1) / TRIAL_BLOCK).cast("int")).repartition(parts, "competition", "_block")


def block_parts(df: DataFrame, trials: int) -> int:
    """Partitions for :func:`in_blocks`, so that each has about 250,000 of the rows of all trials and is sorted in memory."""
    return max(4 * df.sparkSession.sparkContext.defaultParallelism, df.count() * trials // 250_000)


def _trial(df: DataFrame) -> list[str]:
    """The columns that tell the trials of ``df`` apart."""
    return [c for c in ("_block", "trial") if c in df.columns]


def _deal_blocks(df: DataFrame, trials: int, parts: int | None) -> DataFrame:
    """A row per input row and ``_block`` of trials, counted from 0."""
    blocks = max(1, math.ceil(trials / TRIAL_BLOCK))
    spread = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    if parts:
        return spread.repartition(parts, "competition", "_block")
    # A fixed number of parts: the blocks are small, but what they grow into is not.
    parts = 4 * df.sparkSession.sparkContext.defaultParallelism
    return spread.repartition(parts, "_block", *[c for c in ("competition", "id") if c in df.columns]).sortWithinPartitions("_block")


def _explode_trials(blocks: DataFrame, trials: int, parts: int | None) -> DataFrame:
    first = F.col("_block") * TRIAL_BLOCK + 1
    last = F.least(first + TRIAL_BLOCK - 1, F.lit(trials))
    exploded = blocks.select("*", F.explode(F.sequence(first, last)).alias("trial")).withColumn("trial", F.col("trial").cast("int"))
    return exploded if parts else exploded.drop("_block")


def scenario_scores(fixtures: DataFrame, trials: int, seed: int, parts: int | None = None) -> DataFrame:
    """Simulated scores of unplayed fixtures per trial.

    ``fixtures`` has ``competition, id, home_rate, away_rate`` plus any
    columns to carry. Draws are Poisson at the floored rates, uncapped. Rows are
    placed as in :func:`expand_trials`.
    """
    # The lists of probabilities are made after the blocks are dealt, so they never travel.
    dealt = _deal_blocks(fixtures, trials, parts)
    with_cdf = dealt.withColumn("_hc", poisson_cdf(F.col("home_rate"))).withColumn("_ac", poisson_cdf(F.col("away_rate")))
    expanded = _explode_trials(with_cdf, trials, parts)
    key = [F.lit(seed), F.col("competition"), F.col("id"), F.col("trial")]
    drawn = expanded.withColumns({"_hu": uniform(*key, F.lit(1)), "_au": uniform(*key, F.lit(2))})
    return drawn.withColumn("home_goals", draw(F.col("_hc"), F.col("_hu"))).withColumn(
        "away_goals", draw(F.col("_ac"), F.col("_au"))
    ).drop("_hc", "_ac", "_hu", "_au")


def _sides(df: DataFrame, keys: list[str], home_goals: str, away_goals: str) -> DataFrame:
    def side(team: str, opponent: str, scored: str, conceded: str) -> Column:
        return F.struct(F.col(team).alias("team_id"), F.col(opponent).alias("opponent_id"), F.col(scored).cast("long").alias("scored"),
                        F.col(conceded).cast("long").alias("conceded"))

    return df.select(*keys, F.inline(F.array(side("home_id", "away_id", home_goals, away_goals), side("away_id", "home_id", away_goals, home_goals))))


def _table_row() -> list[Column]:
    """What one match adds to a side's row of the table."""
    scored, conceded = F.col("scored"), F.col("conceded")
    return [
        (scored > conceded).cast("long").alias("wins"), (scored == conceded).cast("long").alias("draws"), (scored < conceded).cast("long").alias("losses"),
        scored, conceded,
    ]


def trial_tables(
    played: DataFrame, simulated: DataFrame, entrants: DataFrame, keys: list[str], trials: int, parts: int | None = None, meetings: bool = False
) -> DataFrame:
    """Final table of every trial: played results counted once, plus each trial's draws.

    ``played`` has ``keys, home_id, away_id, home_goals, away_goals``;
    ``simulated`` the same plus ``trial``; ``entrants`` lists ``keys, team_id``
    so teams with nothing left to play still appear in every trial. ``parts``
    tells how ``simulated`` is placed, see :func:`in_blocks`. With ``meetings``
    each team also lists its matches, as ``standings.level_meetings`` needs them.
    """
    trial = _trial(simulated)
    columns = ["wins", "draws", "losses", "scored", "conceded"]
    met = [F.array(F.struct("opponent_id", "scored", "conceded")).alias("meetings")] if meetings else []
    sums = [F.sum(c).alias(c) for c in columns] + [F.flatten(F.collect_list("meetings")).alias("meetings") for _ in met]
    base = _sides(played, keys, "home_goals", "away_goals").select(*keys, "team_id", *_table_row(), *met).groupBy(*keys, "team_id").agg(*sums)
    base = entrants.select(*keys, "team_id").distinct().join(base, [*keys, "team_id"], "left").fillna(0, columns)
    per_trial = expand_trials(base, trials, parts).select(*keys, *trial, "team_id", *columns, *["meetings" for _ in met])
    sim = _sides(simulated, [*keys, *trial], "home_goals", "away_goals").select(*keys, *trial, "team_id", *_table_row(), *met)
    total = per_trial.unionByName(sim).groupBy(*keys, *trial, "team_id").agg(*sums)
    return total.withColumn("goal_difference", F.col("scored") - F.col("conceded")).withColumn(
        "points", 3 * F.col("wins") + F.col("draws")
    )


def rank_trials(tables: DataFrame, keys: list[str]) -> DataFrame:
    """Position within each trial and ``keys`` by points, difference, goals, team id."""
    w = Window.partitionBy(*keys, "trial").orderBy(*rank_order(False))
    return tables.withColumn("position", F.row_number().over(w))


def position_distribution(ranked: DataFrame, keys: list[str], trials: int) -> DataFrame:
    """Share of trials in which each team finishes in each position."""
    return ranked.groupBy(*keys, "team_id", "position").agg((F.count(F.lit(1)) / F.lit(float(trials))).alias("p"))


def expected_table(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of each table column over trials."""
    return ranked.groupBy(*keys, "team_id").agg(
        *[F.avg(c).alias(c) for c in ["wins", "draws", "losses", "scored", "conceded", "points"]]
    )


def zone_probabilities(positions: DataFrame, zones: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Weighted sums of position probabilities per zone; absent positions count 0.

    ``zones`` has ``keys, zone, position, weight``, so each competition has
    its own places at stake; ``names`` fixes the output columns up front.
    """
    joined = positions.join(zones, [*keys, "position"])
    teams = positions.select(*keys, "team_id").distinct()
    wide = joined.groupBy(*keys, "team_id").pivot("zone", names).agg(F.sum(F.col("p") * F.col("weight")))
    return teams.join(wide, [*keys, "team_id"], "left").fillna(0.0, names)


def round_robin(groups: DataFrame, keys: list[str], legs: int = 2) -> DataFrame:
    """All pairings within each group: unordered pairs for one leg, ordered for two.

    ``groups`` has ``keys, team_id``. The pairing is a self-join on the group
    key, bounded by the group size, as a round robin requires.
    """
    teams = groups.select(*keys, "team_id").filter(F.col("team_id").isNotNull()).distinct()
    home = teams.withColumnRenamed("team_id", "home_id")
    away = teams.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("team_id").alias("away_id"))
    cond = F.col("home_id") < F.col("away_id") if legs == 1 else F.col("home_id") != F.col("away_id")
    for k in keys:
        cond = cond & home[k].eqNullSafe(away[f"_o_{k}"])
    return home.join(away, cond).select(*keys, "home_id", "away_id")


def advance_teams(ranked: DataFrame, advancement: DataFrame, keys: list[str]) -> DataFrame:
    """Send teams whose rank falls in an inclusive range to the named round.

    ``ranked`` has ``keys, trial, round, team_id, rank``; ``advancement`` has
    ``keys, from_round, to_round, start, end``, one row per format edge.
    """
    ranges = advancement.select(*keys, F.col("from_round").alias("round"), "to_round", "start", "end")
    return ranked.join(ranges, [*keys, "round"]).filter(F.col("rank").between(F.col("start"), F.col("end"))).select(
        *keys, *_trial(ranked), F.col("to_round").alias("round"), "team_id", "rank")


def pair_entrants(entrants: DataFrame, scheduled: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Ties of one round per trial: scheduled pairs first, the rest drawn at random.

    ``entrants`` has ``keys, trial, team_id``; ``scheduled`` has ``keys,
    home_id, away_id`` for fixtures already known. A scheduled pair counts
    only when both of its teams are entrants of the trial. Of an odd number,
    the last one drawn has a bye: its ``team_b`` is null.
    """
    low, high = F.least("home_id", "away_id").alias("low"), F.greatest("home_id", "away_id").alias("high")
    pairs = scheduled.groupBy(*keys, low, high).agg(F.min("home_id").alias("team_a")).select(
        *keys, F.struct("team_a", F.when(F.col("team_a") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("team_b")).alias("pair"))
    known = pairs.groupBy(*keys).agg(F.collect_list("pair").alias("_pairs"))
    order = uniform(F.lit(seed), *[F.col(k) for k in keys], F.col("trial"), F.col("team_id"), F.lit(7))
    drawn = entrants.groupBy(*keys, *_trial(entrants)).agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "team_id")))["team_id"].alias("_teams"))
    # A trial's entrants are one row, so only the schedule is sent to where they are.
    met = drawn.join(F.broadcast(known), keys, "left").withColumn("_fixed", F.coalesce(
        F.filter("_pairs", lambda p: F.array_contains("_teams", p["team_a"]) & F.array_contains("_teams", p["team_b"])), F.array()))
    taken = F.concat(F.col("_fixed")["team_a"], F.col("_fixed")["team_b"])
    rest = met.withColumn("_taken", taken).withColumn("_rest", F.filter("_teams", lambda team: ~F.array_contains("_taken", team)))
    each = F.transform("_rest", lambda team, i: F.struct(team.alias("team_a"), F.get("_rest", i + 1).alias("team_b")))
    return rest.select(*keys, "trial", F.inline(F.concat("_fixed", F.filter(each, lambda _, i: i % 2 == 0))))


def scheduled_ties(matches: DataFrame, keys: list[str]) -> DataFrame:
    """One row per tie of a knockout round, from its one or two matches.

    ``matches`` has ``keys, id, date_unix, home_id, away_id, home_goals,
    away_goals``, with null goals until a match is complete. ``home_id`` is
    the first leg's host; ``a1, b1`` are the goals of host and guest in the
    first leg, ``a2, b2`` in the second.
    """
    leg = F.struct("date_unix", "id", "home_id", "away_id", "home_goals", "away_goals")
    ties = matches.groupBy(*keys, F.least("home_id", "away_id").alias("_low"), F.greatest("home_id", "away_id").alias("_high")).agg(
        F.array_sort(F.collect_list(leg)).alias("_legs"))
    first, second = F.get("_legs", F.lit(0)), F.get("_legs", F.lit(1))
    same_host = second["home_id"] == first["home_id"]
    return ties.select(
        *keys, first["home_id"].alias("home_id"), first["away_id"].alias("away_id"),
        first["home_goals"].alias("a1"), first["away_goals"].alias("b1"),
        F.when(same_host, second["home_goals"]).otherwise(second["away_goals"]).alias("a2"),
        F.when(same_host, second["away_goals"]).otherwise(second["home_goals"]).alias("b2"))


def _with_lead(df: DataFrame, name: str, rate_a: Column, rate_b: Column, ahead: Column) -> DataFrame:
    """Add the chances that a side ``ahead`` by some goals ends in front (``name_win``) or level (``name_draw``)."""

    def below(sums: Column, goals: Column) -> Column:
        return F.when(goals < 0, 0.0).otherwise(F.coalesce(F.get(sums, goals), F.lit(1.0)))

    def total(until: int) -> Column:
        """Chance that the other side scores at most what leaves this one ``until`` goals in front."""
        a, b, ahead_ = F.col(f"_{name}")["a"], F.col(f"_{name}")["b"], F.col(f"_{name}")["ahead"]
        goals = F.sequence(F.lit(0), F.size(a) - 1)
        return F.aggregate(goals, F.lit(0.0), lambda sum_, i: sum_ + (below(a, i) - below(a, i - 1)) * below(b, i + ahead_ - until))

    known = F.struct(poisson_cdf(rate_a).alias("a"), poisson_cdf(rate_b).alias("b"), ahead.alias("ahead"))
    return df.withColumn(f"_{name}", known).withColumn(f"{name}_win", total(1)).withColumn(f"{name}_draw", total(0) - F.col(f"{name}_win")).drop(f"_{name}")


def tie_chances(pairings: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, team_a, team_b, p``: the chance that ``team_a`` wins each pairing, over one or two legs.

    ``pairings`` has ``keys, team_a, team_b, legs`` and the four rates
    ``a_home_rate, b_away_rate`` (``team_a`` at home) and ``b_home_rate,
    a_away_rate`` (``team_b`` at home). Leg one is hosted by ``team_a``,
    leg two by ``team_b``. ``a1, b1, a2, b2`` hold the goals of legs already
    played, and ``known_winner`` a team known to have gone on; all may be null.

    Level aggregates go to extra time at a third of the rates (floored at 0.2)
    hosted by the last leg's home side, then to an even coin. If the last leg
    is over, its score includes extra time, so the coin decides at once. A
    team without an opponent (null ``team_b``) goes on.
    """
    two, zero = F.col("legs") == 2, F.lit(0.0)

    def left(first: str, first_rate: str, second: str, second_rate: str) -> Column:
        def one(goals: str, rate: str) -> Column:
            return F.when(F.col(goals).isNull(), F.greatest(F.col(rate), F.lit(RATE_FLOOR))).otherwise(zero)

        return one(first, first_rate) + F.when(two, one(second, second_rate)).otherwise(zero)

    def scored(first: str, second: str) -> Column:
        return F.coalesce(first, F.lit(0)) + F.when(two, F.coalesce(second, F.lit(0))).otherwise(0)

    def extra(last: str, only: str) -> Column:
        return F.greatest(F.when(two, F.col(last)).otherwise(F.col(only)) / 3, F.lit(RATE_FLOOR))

    legs = _with_lead(pairings, "legs", left("a1", "a_home_rate", "a2", "a_away_rate"), left("b1", "b_away_rate", "b2", "b_home_rate"), scored("a1", "a2") - scored("b1", "b2"))
    both = _with_lead(legs, "extra", extra("a_away_rate", "a_home_rate"), extra("b_home_rate", "b_away_rate"), F.lit(0))
    over = F.when(two, F.col("a2")).otherwise(F.col("a1")).isNotNull()
    level = F.when(over, 0.5).otherwise(F.col("extra_win") + F.col("extra_draw") / 2)
    played = F.col("legs_win") + F.col("legs_draw") * level
    known = F.when(F.col("team_b").isNull(), 1.0).when(F.col("known_winner").isNotNull(), (F.col("known_winner") == F.col("team_a")).cast("double"))
    return both.select(*keys, "team_a", "team_b", F.coalesce(known, played).alias("p"))


def tie_winners(ties: DataFrame, chances: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """``keys, trial, team_a, team_b, p, winner`` of each tie (``keys, trial, team_a, team_b``).

    All trials share the ``chances`` of a pairing, see :func:`tie_chances`. A tie
    without an opponent needs none.
    """
    drawn = uniform(F.lit(seed), *[F.col(k) for k in keys], F.col("trial"), F.col("team_a"), F.col("team_b"))
    a_wins = F.col("team_b").isNull() | (drawn < F.col("p"))
    return ties.join(chances, [*keys, "team_a", "team_b"], "left").select(
        *keys, "trial", "team_a", "team_b", F.coalesce("p", F.lit(1.0)).alias("p"), F.when(a_wins, F.col("team_a")).otherwise(F.col("team_b")).alias("winner"))


def round_name_key(name: Column) -> Column:
    """Lower-cased round name with spaces and hyphens as underscores."""
    return F.translate(F.lower(name), " -", "__")


def round_probabilities(reached: DataFrame, keys: list[str], trials: int) -> DataFrame:
    """Share of trials in which each team reaches each round.

    ``reached`` has a row per trial, round and team in it.
    """
    return reached.groupBy(*keys, "team_id", round_name_key(F.col("round")).alias("round")).agg(
        (F.count("trial") / F.lit(float(trials))).alias("p")
    )

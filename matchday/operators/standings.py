"""League tables: standings, head-to-head mini-tables and rankings.

Tables are keyed by a list of grouping columns (a season, or a season and a
group, or a competition, trial and group in simulations), so one operator
serves real seasons and simulated ones alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.matches import team_sides


def standings(matches: DataFrame, keys: list[str], corrections: DataFrame | None = None) -> DataFrame:
    """Wins, draws, losses, goals and points per ``keys`` and team.

    ``matches`` carries ``homeID, awayID, homeGoalCount, awayGoalCount`` and
    the ``keys``. Each match counts once for each side. Points are
    ``3 * wins + draws + correction``; ``corrections`` optionally supplies a
    ``correction`` per ``keys`` and ``team_id``.
    """
    sides = team_sides(matches, keys)
    table = sides.groupBy(*keys, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(F.col("scored") > F.col("conceded"), 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(F.col("scored") == F.col("conceded"), 1).otherwise(0)).cast("long").alias("draws"),
        F.sum(F.when(F.col("scored") < F.col("conceded"), 1).otherwise(0)).cast("long").alias("losses"),
        F.sum("scored").cast("long").alias("scored"),
        F.sum("conceded").cast("long").alias("conceded"),
    )
    if corrections is None:
        table = table.withColumn("correction", F.lit(0).cast("long"))
    else:
        table = table.join(corrections, [*keys, "team_id"], "left").withColumn(
            "correction", F.coalesce(F.col("correction"), F.lit(0)).cast("long")
        )
    return table.select(
        *keys,
        "team_id",
        "played",
        "wins",
        "draws",
        "losses",
        "scored",
        "conceded",
        (F.col("scored") - F.col("conceded")).alias("goal_difference"),
        (3 * F.col("wins") + F.col("draws") + F.col("correction")).alias("points"),
    )


def head_to_head(matches: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Mini-table over matches between teams level on points.

    Teams with equal points within ``keys`` form a tie set; only matches
    between two members of the same set count, once and not recursively.
    Every team that shares its points with a rival gets a row, with zeros
    when it never met them.
    """
    rivals = Window.partitionBy(*keys, "points")
    tied = table.select(*keys, "team_id", "points").withColumn("_n", F.count(F.lit(1)).over(rivals)).filter("_n > 1").drop("_n")
    home_pts = tied.withColumnRenamed("team_id", "homeID").withColumnRenamed("points", "_hp")
    away_pts = tied.withColumnRenamed("team_id", "awayID").withColumnRenamed("points", "_ap")
    level = (
        matches.join(home_pts, [*keys, "homeID"])
        .join(away_pts, [*keys, "awayID"])
        .filter(F.col("_hp") == F.col("_ap"))
    )
    mini = team_sides(level, keys).groupBy(*keys, "team_id").agg(
        F.sum(
            F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
        ).cast("long").alias("h2h_points"),
        F.sum(F.col("scored") - F.col("conceded")).cast("long").alias("h2h_goal_difference"),
        F.sum("scored").cast("long").alias("h2h_scored"),
    )
    return (
        tied.join(mini, [*keys, "team_id"], "left")
        .select(
            *keys,
            "team_id",
            F.coalesce("h2h_points", F.lit(0)).cast("long").alias("h2h_points"),
            F.coalesce("h2h_goal_difference", F.lit(0)).cast("long").alias("h2h_goal_difference"),
            F.coalesce("h2h_scored", F.lit(0)).cast("long").alias("h2h_scored"),
        )
    )


def level_meetings(table: DataFrame, keys: list[str]) -> DataFrame:
    """Add the mini-table of :func:`head_to_head` to a table that lists each team's ``meetings``.

    A meeting has ``opponent_id, scored, conceded``. As each row brings its
    matches along, large tables need no join; zeros stand for teams without a rival.
    """
    level = F.collect_list("team_id").over(Window.partitionBy(*keys, "points"))
    met = table.withColumn("_level", level).withColumn("_met", F.filter("meetings", lambda m: F.array_contains("_level", m["opponent_id"])))

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate("_met", F.lit(0).cast("long"), lambda sum_, m: sum_ + value(m))

    return met.withColumns({
        "h2h_points": total(lambda m: F.when(m["scored"] > m["conceded"], 3).when(m["scored"] == m["conceded"], 1).otherwise(0).cast("long")),
        "h2h_goal_difference": total(lambda m: m["scored"] - m["conceded"]),
        "h2h_scored": total(lambda m: m["scored"]),
    }).drop("_level", "_met", "meetings")


def rank_order(h2h: bool) -> list[Column]:
    order = [F.col("points").desc()]
    if h2h:
        order += [F.col("h2h_points").desc(), F.col("h2h_goal_difference").desc(), F.col("h2h_scored").desc()]
    order += [F.col("goal_difference").desc(), F.col("scored").desc(), F.col("team_id").asc()]
    return order


def rank_standings(table: DataFrame, keys: list[str], h2h: DataFrame | None = None) -> DataFrame:
    """Number teams from 1 within ``keys`` by points and tie-breaks.

    With ``h2h``, or if the table has them already, the mini-table points,
    difference and goals come straight after points. The team id ends every
    ordering, so no tie is left.
    """
    ranked = table
    if h2h is not None:
        ranked = ranked.join(h2h, [*keys, "team_id"], "left").fillna(
            0, ["h2h_points", "h2h_goal_difference", "h2h_scored"]
        )
    w = Window.partitionBy(*keys).orderBy(*rank_order("h2h_points" in ranked.columns))
    return ranked.withColumn("position", F.row_number().over(w))


def rank_across_groups(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Number all grouped teams within ``keys`` across their groups.

    Orders by position in the group, then points, goal difference and goals,
    then team id, which lists group winners first, then the best runners-up.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("position").asc(),
        F.col("points").desc(),
        F.col("goal_difference").desc(),
        F.col("scored").desc(),
        F.col("team_id").asc(),
    )
    return ranked.withColumn("overall", F.row_number().over(w))

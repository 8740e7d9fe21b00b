"""Match-level operators: current deliveries, goal timelines and adjusted goals.

The stats feed delivers a match several times; the newest delivery wins.
Goal timelines and adjusted goals are computed inside each match row with
array functions, so they need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_PATTERN = r"^1?\d{1,2}"

# Goal-value adjustments: the man-advantage discount reaches 0.2 at minute 90;
# the late-lead discount grows from minute 70 and reaches 0.5 at minute 90;
# without goal times the advantaged side keeps 0.9 of its goals; xG carries
# 0.67 of the blend at a 1.1 scale (0.737 per xG) and adjusted goals 0.33.
RED_CARD_DISCOUNT = 0.2
LATE_LEAD_FROM_MINUTE = 70
LATE_LEAD_DISCOUNT = 0.5
NO_TIMES_RED_CARD_FACTOR = 0.9
SCALE_TIMES_AND_CARDS = 1.05
SCALE_TIMES_ONLY = 1.04
ADJ_WEIGHT = 0.33
XG_WEIGHT = 0.737


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() = 1`` plans as a WindowGroupLimit, which already drops
    losing rows before the shuffle, so only about one row per key and map
    task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_matches(match_feed: DataFrame) -> DataFrame:
    """One row per match id: the delivery with the greatest ``_LANDED``.

    Rows sharing ``id`` and ``_LANDED`` are identical copies, so any of them
    may be kept.
    """
    return newest_per_key(match_feed, ["id"], [F.col("_LANDED").desc()])


def completed(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("status") == "complete")


def _has_none(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x == F.lit("None")), F.lit(False))


def times_usable(goal_timings_recorded: Column, home_goals: Column, away_goals: Column) -> Column:
    return (goal_timings_recorded == 1) & ~_has_none(home_goals) & ~_has_none(away_goals)


def _side_goals(goals: Column, side: str, side_order: int) -> Column:
    kept = F.filter(
        F.coalesce(goals, F.array().cast("array<string>")),
        lambda x: x.rlike(MINUTE_PATTERN),
    )
    return F.transform(
        kept,
        lambda x: F.struct(
            F.regexp_extract(x, MINUTE_PATTERN, 0).cast("int").alias("minute"),
            x.alias("minute_text"),
            F.lit(side_order).alias("side_order"),
            F.lit(side).alias("side"),
        ),
    )


def goal_timeline(home_goals: Column, away_goals: Column) -> Column:
    """Ordered goals with the running score after each one.

    Goals sort by leading minute, then the raw text (so ``90+10`` comes before
    ``90+2``), then away before home. Each element carries ``minute``,
    ``minute_text``, ``side``, ``home_score``, ``away_score`` and ``lead``,
    the scoring side's margin after the goal.
    """
    ordered = sorted_goals(home_goals, away_goals)

    def with_score(g: Column, i: Column) -> Column:
        upto = F.slice(ordered, 1, i + 1)
        home = F.size(F.filter(upto, lambda x: x["side_order"] == 1))
        away = F.size(F.filter(upto, lambda x: x["side_order"] == 0))
        return F.struct(
            g["minute"].alias("minute"),
            g["minute_text"].alias("minute_text"),
            g["side"].alias("side"),
            home.alias("home_score"),
            away.alias("away_score"),
            F.when(g["side_order"] == 1, home - away).otherwise(away - home).alias("lead"),
        )

    return F.transform(ordered, with_score)


def goal_events(matches: DataFrame) -> DataFrame:
    """One row per recorded goal, numbered per match from 1.

    Matches whose minute lists hold the text ``None`` are left out; elements
    without a leading minute are dropped; null lists give no rows.
    """
    kept = matches.filter(~_has_none(F.col("homeGoals")) & ~_has_none(F.col("awayGoals")))
    return kept.select(
        "id", F.posexplode(goal_timeline(F.col("homeGoals"), F.col("awayGoals"))).alias("pos", "g")
    ).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("g.side").alias("side"),
        F.col("g.minute").alias("minute"),
        F.col("g.minute_text").alias("minute_text"),
        F.col("g.home_score").cast("int").alias("home_score"),
        F.col("g.away_score").cast("int").alias("away_score"),
        F.col("g.lead").cast("int").alias("lead"),
    )


def advantaged_side(card_timings_recorded: Column, home_reds: Column, away_reds: Column) -> Column:
    """``home`` or ``away`` for the side with fewer red cards when cards are usable."""
    usable = card_timings_recorded == 1
    return (
        F.when(usable & (home_reds < away_reds), F.lit("home"))
        .when(usable & (away_reds < home_reds), F.lit("away"))
        .otherwise(F.lit(None).cast("string"))
    )


def sorted_goals(home_goals: Column, away_goals: Column) -> Column:
    """Both minute lists merged and ordered by minute, text, then away before home."""
    return F.array_sort(F.concat(_side_goals(home_goals, "home", 1), _side_goals(away_goals, "away", 0)))


def _adjusting_fold(goals: Column, advantaged: Column) -> Column:
    """One pass over the ordered goals carrying the score and both sides' value.

    Each goal is worth 1, times ``1 - 0.2 t/90`` for the advantaged side and
    ``1 - 0.5 max(t - 70, 0)/20`` when its side then leads by two or more,
    with ``t`` the minute capped at 90.
    """
    zero = F.struct(
        F.lit(0).alias("h"), F.lit(0).alias("a"), F.lit(0.0).alias("hv"), F.lit(0.0).alias("av")
    )

    def step(acc: Column, g: Column) -> Column:
        is_home = g["side_order"] == 1
        h = acc["h"] + F.when(is_home, 1).otherwise(0)
        a = acc["a"] + F.when(is_home, 0).otherwise(1)
        lead = F.when(is_home, h - a).otherwise(a - h)
        t = F.least(g["minute"], F.lit(90)).cast("double")
        side = F.when(is_home, F.lit("home")).otherwise(F.lit("away"))
        red = F.when(advantaged == side, F.lit(1.0) - (t / 90) * RED_CARD_DISCOUNT).otherwise(1.0)
        late = F.greatest(t - LATE_LEAD_FROM_MINUTE, F.lit(0.0)) / (90 - LATE_LEAD_FROM_MINUTE) * LATE_LEAD_DISCOUNT
        value = red * F.when(lead > 1, F.lit(1.0) - late).otherwise(1.0)
        return F.struct(
            h.alias("h"),
            a.alias("a"),
            (acc["hv"] + F.when(is_home, value).otherwise(0.0)).alias("hv"),
            (acc["av"] + F.when(is_home, 0.0).otherwise(value)).alias("av"),
        )

    return F.aggregate(goals, zero, step)


def adjusted_goals(matches: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Adjusted goals and the xG blend for every row of ``matches``, with the ``carried`` columns.

    With usable goal times each goal is worth 1, discounted for a man
    advantage and for a late goal by a side already two up; without them
    the raw score is used and the advantaged side keeps 0.9 of it. The result
    is scaled by 1.05, 1.04 or 1 depending on which timings exist, then
    blended with xG when the match has any. The work is three narrow
    projections: order the goals, fold them once, then scale and blend.
    """
    times = times_usable(F.col("goal_timings_recorded"), F.col("homeGoals"), F.col("awayGoals"))
    cards = F.col("card_timings_recorded") == 1
    adv = advantaged_side(F.col("card_timings_recorded"), F.col("team_a_red_cards"), F.col("team_b_red_cards"))
    keep = ["id", "homeGoalCount", "awayGoalCount", "team_a_xg", "team_b_xg", "total_xg",
            "_COUNTRY", "_NAME", "_YEAR", "_SEASON_ID", *carried]
    staged = matches.select(
        *keep,
        times.alias("_times"),
        cards.alias("_cards"),
        adv.alias("_adv"),
        F.when(times, sorted_goals(F.col("homeGoals"), F.col("awayGoals"))).alias("_goals"),
    )
    staged = staged.select(*keep, "_times", "_cards", "_adv", _adjusting_fold(F.col("_goals"), F.col("_adv")).alias("_fold"))
    scale = F.when(F.col("_times") & F.col("_cards"), SCALE_TIMES_AND_CARDS).when(F.col("_times"), SCALE_TIMES_ONLY).otherwise(1.0)

    def side_adj(side: str, count: str, timed: str) -> Column:
        untimed = F.col(count).cast("double") * F.when(F.col("_adv") == F.lit(side), NO_TIMES_RED_CARD_FACTOR).otherwise(1.0)
        return F.when(F.col("_times"), F.col("_fold")[timed]).otherwise(untimed) * scale

    with_adj = staged.select(
        *keep,
        side_adj("home", "homeGoalCount", "hv").alias("home_adj"),
        side_adj("away", "awayGoalCount", "av").alias("away_adj"),
    )
    has_xg = F.col("total_xg") > 0
    return with_adj.select(
        "id",
        "home_adj",
        "away_adj",
        F.when(has_xg, ADJ_WEIGHT * F.col("home_adj") + XG_WEIGHT * F.col("team_a_xg"))
        .otherwise(F.col("home_adj"))
        .alias("home_avg"),
        F.when(has_xg, ADJ_WEIGHT * F.col("away_adj") + XG_WEIGHT * F.col("team_b_xg"))
        .otherwise(F.col("away_adj"))
        .alias("away_avg"),
        "_COUNTRY",
        "_NAME",
        "_YEAR",
        "_SEASON_ID",
        *carried,
    )


def team_sides(matches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stack each match into a home row and an away row in one scan.

    Columns: ``team_id``, ``opponent_id``, ``is_home``, ``scored``,
    ``conceded`` plus any ``extra`` columns carried from the match.
    """
    extra = extra or []
    carried = [F.col(c) for c in extra]
    home = F.struct(
        F.col("homeID").alias("team_id"),
        F.col("awayID").alias("opponent_id"),
        F.lit(True).alias("is_home"),
        F.col("homeGoalCount").alias("scored"),
        F.col("awayGoalCount").alias("conceded"),
    )
    away = F.struct(
        F.col("awayID").alias("team_id"),
        F.col("homeID").alias("opponent_id"),
        F.lit(False).alias("is_home"),
        F.col("awayGoalCount").alias("scored"),
        F.col("homeGoalCount").alias("conceded"),
    )
    return matches.select(*carried, F.inline(F.array(home, away)))

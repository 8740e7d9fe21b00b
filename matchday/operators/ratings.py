"""Published rating snapshots: latest and lagged versions, as-of lookups,
power ratings, leaderboards and expected goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.poisson import scoring_rate, with_power_rating
from matchday.operators.ranks import with_rank

WEEK = 604800
# Ratings run from 0 to 100; rows are ranked in ranges of this width.
RATING_STEP = 0.1


def latest_snapshot(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """All rows of each key's newest version (join to the group maximum)."""
    newest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(newest, [*keys, version], "left_semi")


def lagged_snapshot(df: DataFrame, keys: list[str], version: str, lag: int = WEEK) -> DataFrame:
    """Each key's newest version at or before the global newest version minus ``lag``.

    The cut-off is taken over all keys together, not per key.
    """
    cutoff = df.agg((F.max(version) - F.lit(lag)).alias("_cutoff"))
    eligible = df.join(F.broadcast(cutoff), F.col(version) <= F.col("_cutoff")).drop("_cutoff")
    return latest_snapshot(eligible, keys, version)


def unique_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with exact repeats removed (one per type, version and id)."""
    return ratings.dropDuplicates(["_TYPE", "_DATE_UNIX", "id"])


def unique_divisions(divisions: DataFrame) -> DataFrame:
    return divisions.dropDuplicates(["_TYPE", "_DATE_UNIX", "division"])


def power_ratings(ratings: DataFrame) -> DataFrame:
    """Scoring rates and power rating of each rating row."""
    rated = with_power_rating(ratings.select("id", "_TYPE", "_DATE_UNIX", "offence", "defence"))
    return rated.select(
        "id",
        F.col("_TYPE").alias("type"),
        F.col("_DATE_UNIX").alias("version"),
        "offence_rate",
        "defence_rate",
        "rating",
    )


def rank_by_rating(df: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Standard competition rank by unrounded rating, descending, within ``keys``."""
    return with_rank(df, "rating", RATING_STEP, name, tuple(keys))


def rank_movement(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Rank now and a week earlier per type; movement is old rank minus new rank."""
    now = rank_by_rating(power_ratings(current), ["type"])
    before = rank_by_rating(power_ratings(previous), ["type"], "previous_rank").select(
        "type", "id", "previous_rank"
    ).dropDuplicates(["type", "id"])
    return now.join(before, ["type", "id"], "left").select(
        "type",
        "id",
        "rating",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("movement"),
    )


def leaderboard(teams: DataFrame, current: DataFrame, previous: DataFrame, keep_new: bool) -> DataFrame:
    """Rank rated teams by power rating now and a week ago.

    ``teams`` carries ``footystats_id``, ``name``, ``solver_id`` and optionally
    ``league_name``. With ``keep_new`` teams without a previous rating stay
    with a null movement; otherwise they drop out after ranking.
    """
    cur = power_ratings(unique_ratings(current)).select(
        F.col("id").alias("solver_id"), "offence_rate", "defence_rate", "rating"
    )
    prev = power_ratings(unique_ratings(previous)).select(F.col("id").alias("solver_id"), F.col("rating").alias("_prev"))
    ranked = rank_by_rating(teams.join(cur, "solver_id"), [])
    prev_ranked = with_rank(teams.join(prev, "solver_id"), "_prev", RATING_STEP, "previous_rank").select("footystats_id", "previous_rank")
    joined = ranked.join(prev_ranked, "footystats_id", "left" if keep_new else "inner")
    return joined.select(
        "footystats_id",
        "name",
        *(["league_name"] if "league_name" in teams.columns else []),
        "rank",
        F.round("rating", 1).alias("rating"),
        F.round("offence_rate", 2).alias("offence"),
        F.round("defence_rate", 2).alias("defence"),
        (F.col("previous_rank") - F.col("rank")).alias("movement"),
    )


def expected_goals(
    fixtures: DataFrame,
    ratings: DataFrame,
    divisions: DataFrame,
    floor: float | None = 0.2,
) -> DataFrame:
    """Home and away scoring rates of each fixture.

    ``fixtures`` carries ``id``, ``type``, ``division``, ``home_sid``,
    ``away_sid`` and ``h`` (1 at the home side's ground). Ratings are the
    rows of the type's version to use. A missing input gives null.
    """
    r = ratings.select("_TYPE", "id", "offence", "defence")
    home = r.select(
        F.col("_TYPE").alias("type"), F.col("id").alias("home_sid"),
        F.col("offence").alias("home_offence"), F.col("defence").alias("home_defence"),
    )
    away = r.select(
        F.col("_TYPE").alias("type"), F.col("id").alias("away_sid"),
        F.col("offence").alias("away_offence"), F.col("defence").alias("away_defence"),
    )
    div = divisions.select(F.col("_TYPE").alias("type"), "division", "avg_goal", "home_adv")
    joined = (
        fixtures.join(home, ["type", "home_sid"], "left")
        .join(away, ["type", "away_sid"], "left")
        .join(div, ["type", "division"], "left")
    )
    return with_expected_goals(joined, floor)


def with_expected_goals(df: DataFrame, floor: float | None) -> DataFrame:
    """Add ``home_exp`` and ``away_exp`` from rating columns already joined."""
    adv = F.col("home_adv") * F.col("h")
    home = F.col("avg_goal") + adv + F.col("home_offence") + F.col("away_defence")
    away = F.col("avg_goal") - adv + F.col("away_offence") + F.col("home_defence")
    if floor is not None:
        home, away = scoring_rate(home, floor), scoring_rate(away, floor)
    return df.withColumn("home_exp", home).withColumn("away_exp", away)


def _presence(rows: DataFrame, places: DataFrame, on: str, name: str, alias: str) -> DataFrame:
    """For each ``name`` the runs of neighbouring versions that hold it, as first and last place."""
    keys = ["team_type", "league_type", alias]
    known = rows.select(F.col("_TYPE").alias(on), F.col("_DATE_UNIX").alias("version"), F.col(name).alias(alias)).join(places, [on, "version"])
    run = F.col("place") - F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    return known.withColumn("run", run).groupBy(*keys, "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).groupBy(*keys).agg(
        F.collect_list(F.struct("first", "last")).alias(f"{alias}_runs"))


def as_of_ratings(events: DataFrame, ratings: DataFrame, divisions: DataFrame, strict: bool) -> DataFrame:
    """Newest rating version before (``strict``) or at an event that holds
    both teams and the division.

    ``events`` carries ``id`` (of any type), ``t`` (epoch seconds), ``team_type``,
    ``league_type``, ``division``, ``home_sid`` and ``away_sid``. Each team and
    division has a short list of runs of versions that hold it. The newest common
    version is the newest one before the event or the end of one of these runs, so
    an event meets each list once, never all versions.
    """
    r, d = unique_ratings(ratings), unique_divisions(divisions)
    versions = r.select("_TYPE", F.col("_DATE_UNIX").alias("version")).distinct()
    of_teams, of_leagues = (versions.withColumnRenamed("_TYPE", name) for name in ("team_type", "league_type"))
    order = Window.partitionBy("team_type", "league_type").orderBy("version")
    places = of_teams.join(of_leagues, "version").withColumn("place", F.row_number().over(order))
    lists = places.groupBy("team_type", "league_type").agg(F.array_sort(F.collect_list("version")).alias("versions"))
    runs = ["home_sid_runs", "away_sid_runs", "division_runs"]

    before = F.size(F.filter("versions", lambda v: v < F.col("t") if strict else v <= F.col("t")))
    ends = F.flatten(F.array(*[F.transform(c, lambda run: run["last"]) for c in runs]))

    def held(place: Column, c: str) -> Column:
        return F.exists(c, lambda run: (run["first"] <= place) & (place <= run["last"]))

    newest = F.array_max(F.filter(F.array_append(ends, F.col("before")), lambda p: (p <= F.col("before")) & held(p, runs[0]) & held(p, runs[1]) & held(p, runs[2])))
    placed = (
        events.join(lists, ["team_type", "league_type"])
        .join(_presence(r, places, "team_type", "id", "home_sid"), ["team_type", "league_type", "home_sid"])
        .join(_presence(r, places, "team_type", "id", "away_sid"), ["team_type", "league_type", "away_sid"])
        .join(_presence(d, places, "league_type", "division", "division"), ["team_type", "league_type", "division"])
        # Exploded as an array of one, so that Spark doesn't work the lists out once more to filter by the result.
        .withColumn("before", before).select("*", F.explode(F.array(newest)).alias("newest")).filter("newest is not null")
        .select("id", "team_type", "league_type", "home_sid", "away_sid", "division", F.element_at("versions", F.col("newest")).alias("version"))
    )

    def side(name: str) -> DataFrame:
        return r.select(F.col("_TYPE").alias("team_type"), F.col("_DATE_UNIX").alias("version"), F.col("id").alias(f"{name}_sid"),
                        F.col("offence").alias(f"{name}_offence"), F.col("defence").alias(f"{name}_defence"))

    div = d.select(F.col("_TYPE").alias("league_type"), F.col("_DATE_UNIX").alias("version"), "division", "avg_goal", "home_adv")
    return (
        placed.join(side("home"), ["team_type", "version", "home_sid"])
        .join(side("away"), ["team_type", "version", "away_sid"])
        .join(div, ["league_type", "version", "division"])
        .select("id", "version", "home_offence", "home_defence", "away_offence", "away_defence", "avg_goal", "home_adv")
    )

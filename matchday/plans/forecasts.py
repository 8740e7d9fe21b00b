"""League forecasts and the outlook boards built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import entities, ratings, simulation, stakes
from matchday.plans import common
from matchday.session import path_exists, work_dir
from matchday.sources.sinks import newest_published, publish_snapshot

TRIALS = 10000
SEED = 20261130
# 2026-09-01 00:00 UTC.
SEASON_START = 1788220800
COMP = ["competition"]
VERSION = "_DATE_UNIX"

# Places at stake, as named in the zone table of each competition.
ZONES = ["title", "continental", "relegation"]


def latest_season_ids(f) -> DataFrame:
    return entities.latest_seasons(f.season_info).select(
        F.col("id").alias("_SEASON_ID"), F.col("_NAME").alias("competition")
    )


def season_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Matches of each competition's latest season, labelled with their round."""
    f = common.feeds(spark, root)
    return _season_fixtures(f)


def _season_fixtures(f) -> DataFrame:
    latest = latest_season_ids(f)
    rounds = (
        f.standing_tables.join(latest.select("_SEASON_ID"), "_SEASON_ID", "left_semi")
        .select("_SEASON_ID", F.explode("specific_tables").alias("r"))
        .select("_SEASON_ID", F.col("r.round_id").alias("roundID"), F.col("r.round").alias("round"))
        .groupBy("_SEASON_ID", "roundID")
        .agg(F.min("round").alias("round"))
    )
    return (
        common.current_matches(f)
        .join(latest, "_SEASON_ID")
        .join(rounds, ["_SEASON_ID", "roundID"])
        .select("id", "competition", "round", "homeID", "awayID", "status", "date_unix", "homeGoalCount", "awayGoalCount")
    )


def team_strengths(f) -> DataFrame:
    """``team_id, type, offence, defence`` of every rated team, from the newest ratings."""
    teams = common.master_teams(f).select(F.col("footystats_id").alias("team_id"), "solver_id", "type")
    snaps = ratings.unique_ratings(ratings.latest_snapshot(f.rating_snapshots, ["_TYPE"], "_DATE_UNIX")).select(
        F.col("_TYPE").alias("type"), F.col("id").alias("solver_id"), "offence", "defence"
    )
    return teams.join(snaps, ["type", "solver_id"]).select("team_id", "type", "offence", "defence")


def _season_teams(f) -> DataFrame:
    latest = latest_season_ids(f)
    entrants = f.team_feed.join(latest, "_SEASON_ID").select("competition", F.col("id").alias("team_id")).distinct()
    return entrants.join(team_strengths(f), "team_id").select("competition", "team_id", "offence", "defence")


def season_teams(spark: SparkSession, root: str) -> DataFrame:
    return _season_teams(common.feeds(spark, root))


def division_factors(f) -> DataFrame:
    """``type, division, avg_goal, home_adv`` of the newest ratings."""
    return ratings.unique_divisions(ratings.latest_snapshot(f.division_snapshots, ["_TYPE"], "_DATE_UNIX")).select(
        F.col("_TYPE").alias("type"), "division", "avg_goal", "home_adv"
    )


def _league_factors(f) -> DataFrame:
    return common.master_leagues(f).select(F.col("footystats_name").alias("competition"), "type", "division").join(
        division_factors(f), ["type", "division"]
    ).select("competition", "avg_goal", "home_adv")


def league_factors(spark: SparkSession, root: str) -> DataFrame:
    return _league_factors(common.feeds(spark, root))


def round_robin(spark: SparkSession, root: str, legs: int = 2) -> DataFrame:
    """Fixtures for every group of the standings feed: each pair once or twice."""
    f = common.feeds(spark, root)
    groups = (
        f.standing_tables.select("_SEASON_ID", F.explode("specific_tables").alias("r"))
        .select("_SEASON_ID", F.col("r.round").alias("round"), F.explode("r.groups").alias("g"))
        .select("_SEASON_ID", "round", F.col("g.name").alias("group"), F.explode("g.table.id").alias("team_id"))
    )
    return simulation.round_robin(groups, ["_SEASON_ID", "round", "group"], legs)


def stale_forecasts(
    spark: SparkSession, root: str, rating_type: str | None = None, last_forecasts: DataFrame | None = None
) -> DataFrame:
    """Simulated competitions with a completed match newer than their last forecast."""
    f = common.feeds(spark, root)
    lg = common.master_leagues(f).filter(F.col("is_simulate"))
    if rating_type is not None:
        lg = lg.filter(F.col("type") == rating_type)
    done = common.completed_matches(f).groupBy("_SEASON_ID").agg(F.max("date_unix").alias("newest_match"))
    out = lg.select(F.col("footystats_name").alias("competition"), "type", F.col("latest_season_id").alias("_SEASON_ID")).join(
        done, "_SEASON_ID"
    )
    if last_forecasts is None:
        out = out.withColumn("last_forecast", F.lit(0).cast("long"))
    else:
        out = out.join(last_forecasts, "competition", "left").withColumn(
            "last_forecast", F.coalesce(F.col("last_forecast"), F.lit(0)).cast("long")
        )
    return out.filter(F.col("newest_match") > F.col("last_forecast")).select("competition", "type", "newest_match", "last_forecast")


def rated_fixtures(f, competitions: DataFrame | None = None) -> DataFrame:
    """Latest-season fixtures with floored scoring rates; unrated fixtures drop out."""
    fx = _season_fixtures(f).withColumnRenamed("homeID", "home_id").withColumnRenamed("awayID", "away_id")
    if competitions is not None:
        fx = fx.join(competitions, "competition", "left_semi")
    return simulation.with_rates(fx, _season_teams(f), _league_factors(f))


def scenario_scores(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    """Scores per fixture and trial: played matches keep their score, the rest are drawn."""
    f = common.feeds(spark, root)
    fx = rated_fixtures(f)
    played = fx.filter(F.col("status") == "complete")
    fixed = simulation.expand_trials(
        played.select("competition", "id", F.col("homeGoalCount").alias("home_goals"), F.col("awayGoalCount").alias("away_goals")),
        trials,
    )
    drawn = simulation.scenario_scores(fx.filter(F.col("status") != "complete"), trials, seed)
    cols = ["id", "trial", F.col("home_goals").cast("int").alias("home_goals"), F.col("away_goals").cast("int").alias("away_goals")]
    return fixed.select(*cols).unionByName(drawn.select(*cols))


def simulated_leagues(f) -> DataFrame:
    return common.master_leagues(f).filter(F.col("is_simulate")).select(F.col("footystats_name").alias("competition"))


def _league_trials(f, trials: int, seed: int, keys: list[str], fixtures: DataFrame | None = None) -> DataFrame:
    fx = rated_fixtures(f, simulated_leagues(f)) if fixtures is None else fixtures
    played = fx.filter(F.col("status") == "complete").select(
        *keys, "home_id", "away_id", F.col("homeGoalCount").alias("home_goals"), F.col("awayGoalCount").alias("away_goals")
    )
    todo = fx.filter(F.col("status") != "complete")
    simulated = simulation.scenario_scores(todo, trials, seed).select(*keys, "trial", "home_id", "away_id", "home_goals", "away_goals")
    entrants = fx.select(*keys, F.explode(F.array("home_id", "away_id")).alias("team_id"))
    tables = simulation.trial_tables(played, simulated, entrants, keys, trials)
    return simulation.rank_trials(tables, keys)


def fixture_stakes(spark: SparkSession, root: str, as_of: int = SEASON_START, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    """How each remaining league fixture changes its sides' chances of the places at stake.

    Matches after ``as_of`` count as unplayed, whatever the feed says.
    """
    f = common.feeds(spark, root)
    zones = zone_places(f)
    leagues = simulated_leagues(f).join(zones, "competition", "left_semi")
    fixtures = _checkpointed(spark, rated_fixtures(f, leagues).withColumn("status", F.when(F.col("date_unix") > as_of, "incomplete").otherwise(F.col("status"))))
    ranked = _league_trials(f, trials, seed, COMP, fixtures)
    # The draws depend on the seed alone, so these are the scores that the tables hold.
    simulated = simulation.scenario_scores(fixtures.filter("status <> 'complete'"), trials, seed)
    return stakes.fixture_stakes(simulated, ranked, zones, trials)


def rating_version(f) -> int:
    """Newest published rating version: the version stamp of a forecast run."""
    return f.rating_snapshots.agg(F.max("_DATE_UNIX")).first()[0]


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage after the trial expansion: a reliable checkpoint in the
    shared folder, so a lost executor recomputes from there, not from the feeds."""
    from matchday.session import checkpoint_root

    checkpoint_root(spark)
    return df.checkpoint(eager=True)


FORECAST = ["competition", "team_id", "position", "p", "wins", "draws", "losses", "scored", "conceded", "points"]


def league_forecast(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED, target: str | None = None) -> DataFrame:
    """Position probabilities and expected final table of each simulated league.

    Rows are stored under ``target`` by competition and rating version, replacing
    that version only. Boards read the newest version that is complete.
    """
    f = common.feeds(spark, root)
    ranked = _checkpointed(spark, _league_trials(f, trials, seed, COMP))
    pos = simulation.position_distribution(ranked, COMP, trials)
    out = pos.join(simulation.expected_table(ranked, COMP), [*COMP, "team_id"]).select(*FORECAST)
    version, path = rating_version(f), f"{target or work_dir(spark, 'league_forecast')}/leagues"
    publish_snapshot(out.withColumn(VERSION, F.lit(version)), path, COMP, VERSION)
    return spark.read.parquet(f"{path}/rows").filter(F.col(VERSION) == version).select(*FORECAST)


def stored_league_forecast(spark: SparkSession, root: str, trials: int, seed: int, target: str | None) -> DataFrame:
    """The newest complete forecast of each league under ``target``; one is made first if there is none."""
    store = target or work_dir(spark, "league_forecast")
    if not path_exists(spark, f"{store}/leagues/published"):
        league_forecast(spark, root, trials, seed, store)
    return newest_published(spark, f"{store}/leagues", COMP, VERSION)


def position_distribution(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    f = common.feeds(spark, root)
    return simulation.position_distribution(_league_trials(f, trials, seed, COMP), COMP, trials)


def expected_table(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    f = common.feeds(spark, root)
    return simulation.expected_table(_league_trials(f, trials, seed, COMP), COMP)


def zone_places(f) -> DataFrame:
    """``competition, zone, position, weight`` of every place at stake."""
    return f.league_zones.select("competition", "zone", F.col("position").cast("int").alias("position"), "weight").distinct()


def zone_probabilities(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    f = common.feeds(spark, root)
    pos = simulation.position_distribution(_league_trials(f, trials, seed, COMP), COMP, trials)
    return simulation.zone_probabilities(pos, zone_places(f), COMP, ZONES)


def _team_ratings(f) -> DataFrame:
    """Newest power rating of every stats team through its rating key."""
    teams = common.master_teams(f).select(F.col("footystats_id").alias("team_id"), "name", "solver_id", "type")
    snaps = ratings.power_ratings(ratings.unique_ratings(ratings.latest_snapshot(f.rating_snapshots, ["_TYPE"], "_DATE_UNIX")))
    return teams.join(
        snaps.select("type", F.col("id").alias("solver_id"), "rating", "offence_rate", "defence_rate"), ["type", "solver_id"], "left"
    )


def league_outlook(spark: SparkSession, root: str, trials: int = TRIALS, seed: int = SEED, target: str | None = None) -> DataFrame:
    """Latest league forecast with rating, expected points, goal difference and zones.

    It is read from ``target``, where :func:`league_forecast` stores it.
    """
    f = common.feeds(spark, root)
    stored = stored_league_forecast(spark, root, trials, seed, target)
    exp = stored.select("competition", "team_id", "scored", "conceded", "points").distinct()
    zones = simulation.zone_probabilities(stored, zone_places(f), COMP, ZONES)
    board = exp.join(zones, [*COMP, "team_id"], "left").join(_team_ratings(f), "team_id", "left")
    return board.select(
        "competition", "team_id", "name",
        F.round("rating", 1).alias("rating"), F.round("offence_rate", 2).alias("offence"), F.round("defence_rate", 2).alias("defence"),
        F.round("points", 1).alias("points"), F.round(F.col("scored") - F.col("conceded"), 1).alias("goal_difference"),
        *[F.round(F.coalesce(F.col(z), F.lit(0.0)), 3).alias(z) for z in ZONES],
    ).orderBy("competition", F.col("points").desc(), "team_id")


# Reference SQL (DuckDB dialect) for two legs, used by the tests.
ROUND_ROBIN_SQL = """
WITH g AS (
  SELECT DISTINCT _SEASON_ID, r.round AS round, gr.name AS "group", t.id AS team_id
  FROM standing_tables, unnest(specific_tables) AS a(r), unnest(r.groups) AS b(gr), unnest(gr."table") AS c(t)
  WHERE t.id IS NOT NULL
)
SELECT x._SEASON_ID, x.round, x."group", x.team_id AS home_id, y.team_id AS away_id
FROM g x JOIN g y
  ON x._SEASON_ID = y._SEASON_ID AND x.round IS NOT DISTINCT FROM y.round
 AND x."group" IS NOT DISTINCT FROM y."group" AND x.team_id <> y.team_id
"""

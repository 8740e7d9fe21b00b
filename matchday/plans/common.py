"""Shared building blocks of the jobs: the current views of each feed and the
conformed dimensions that most reports join to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import entities, matches, odds
from matchday.sources.tables import Feeds


def feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(spark, root)


def local_label(seconds: Column) -> Column:
    """Epoch seconds as Hong Kong local time, ``YYYY-MM-DD HH:MM``, whatever the session's zone."""
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.substring(F.convert_timezone(F.lit("UTC"), F.lit("Asia/Hong_Kong"), utc).cast("string"), 1, 16)


def current_matches(f: Feeds) -> DataFrame:
    """Newest delivery of every stats-feed match."""
    return matches.current_matches(f.match_feed)


def completed_matches(f: Feeds) -> DataFrame:
    return matches.completed(current_matches(f))


def newest_captures(f: Feeds) -> DataFrame:
    """Newest raw capture of every odds-feed match."""
    return odds.newest_capture(f.odds_captures)


def clean_odds(f: Feeds) -> DataFrame:
    return odds.clean_odds(f.odds_captures)


def latest_odds(f: Feeds) -> DataFrame:
    return odds.latest_odds(clean_odds(f))


def master_leagues(f: Feeds) -> DataFrame:
    return entities.master_leagues(f.season_info, f.team_feed, f.league_crosswalk, newest_captures(f))


def master_teams(f: Feeds, leagues: DataFrame | None = None) -> DataFrame:
    lg = master_leagues(f) if leagues is None else leagues
    return entities.master_teams(f.team_feed, f.team_crosswalk, f.odds_teams, lg)


def league_by_code(leagues: DataFrame) -> DataFrame:
    """One competition per odds tournament code (the first by name when shared)."""
    return matches.newest_per_key(
        leagues.filter(F.col("hkjc_id").isNotNull()), ["hkjc_id"], [F.col("footystats_name").asc()]
    )


def odds_fixtures(f: Feeds, captures: DataFrame | None = None) -> DataFrame:
    """Newest capture of each odds match, or each of ``captures``, with both sides' and the league's keys.

    Columns: ``id``, ``t`` (capture epoch), ``h``, the team rating keys,
    types and rated flags, and the league's type and division.
    """
    leagues = master_leagues(f)
    teams = entities.team_lookup_by_odds_id(master_teams(f, leagues))
    lg = league_by_code(leagues).select(
        F.col("hkjc_id").alias("_code"), F.col("type").alias("league_type"), "division"
    )
    home = teams.select(
        F.col("hkjc_id").alias("_hid"), F.col("solver_id").alias("home_sid"), F.col("type").alias("home_type"),
        F.col("footystats_id").alias("home_footystats_id"),
    )
    away = teams.select(
        F.col("hkjc_id").alias("_aid"), F.col("solver_id").alias("away_sid"), F.col("type").alias("away_type"),
        F.col("footystats_id").alias("away_footystats_id"),
    )
    cap = (newest_captures(f) if captures is None else captures).select(
        "id",
        F.unix_seconds("_TIMESTAMP").alias("t"),
        odds.home_advantage(F.col("venue")).alias("h"),
        F.col("homeTeam.id").alias("_hid"),
        F.col("awayTeam.id").alias("_aid"),
        F.col("tournament.code").alias("_code"),
    )
    return (
        cap.join(home, "_hid", "left")
        .join(away, "_aid", "left")
        .join(lg, "_code", "left")
        .drop("_hid", "_aid", "_code")
    )


def individually_rated(fixtures: DataFrame) -> DataFrame:
    """Fixtures whose two sides each carry their own rating, not a pooled one."""

    def own(sid: str, typ: str):
        return F.col(sid).rlike(r"^[0-9]+$") | (F.col(typ) == "International")

    return fixtures.filter(
        F.col("home_sid").isNotNull() & F.col("away_sid").isNotNull()
        & own("home_sid", "home_type") & own("away_sid", "away_type")
    )

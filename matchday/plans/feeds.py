"""Jobs over the raw feeds: landing, match timelines, tables and odds.

Every job takes the Spark session and the folder holding the landed tables
and returns a DataFrame; jobs that store results also write them under a
fresh folder below the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.operators import entities, matches, odds, standings
from matchday.plans import common
from matchday.session import AS_OF, work_dir
from matchday.sources import landing, schemas
from matchday.sources.sinks import replace_table, write_snapshot
from matchday.sources.tables import read_table

SEASON = ["_SEASON_ID"]


def load_match_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the match feed, keep each match's newest delivery and merge it
    into the table stored by season under ``target``; returns the stored rows.

    ``target`` is a fresh folder unless given; rejected rows go to its
    ``quarantine`` folder with a reason.
    """
    out = target or work_dir(spark, "match_feed")
    feed = read_table(spark, root, "match_feed", schemas.MATCH_FEED)
    return landing.land_match_feed(feed, f"{out}/current", f"{out}/quarantine").select(*landing.MATCH_COLUMNS)


def adjusted_goals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Adjusted goals of every completed match, stored per competition and season under ``target``."""
    f = common.feeds(spark, root)
    adj = matches.adjusted_goals(common.completed_matches(f))
    out = f"{target or work_dir(spark, 'adjusted_goals')}/adjusted"
    write_snapshot(adj, out, ["_NAME", "_SEASON_ID"])
    return spark.read.parquet(out).select("id", "home_adj", "away_adj", "home_avg", "away_avg")


def goal_events(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return matches.goal_events(common.current_matches(f)).select("id", "ordinal", "side", "minute", "minute_text")


def running_score(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return matches.goal_events(common.current_matches(f)).select(
        "id", "ordinal", "side", "minute", "home_score", "away_score", "lead"
    )


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return standings.standings(common.completed_matches(f), SEASON)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    done = common.completed_matches(f)
    return standings.head_to_head(done, standings.standings(done, SEASON), SEASON)


def rank_standings(spark: SparkSession, root: str, h2h: bool = False) -> DataFrame:
    f = common.feeds(spark, root)
    done = common.completed_matches(f)
    table = standings.standings(done, SEASON)
    mini = standings.head_to_head(done, table, SEASON) if h2h else None
    return standings.rank_standings(table, SEASON, mini).select(
        "_SEASON_ID", "team_id", "points", "goal_difference", "scored", "position"
    )


def league_table_with_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Each season's table beside goals for and against counted as adjusted goals."""
    f = common.feeds(spark, root)
    done = common.completed_matches(f)
    ranked = standings.rank_standings(standings.standings(done, SEASON), SEASON)
    with_adj = matches.adjusted_goals(done, ("homeID", "awayID"))
    sides = with_adj.select(
        "_SEASON_ID",
        F.inline(
            F.array(
                F.struct(F.col("homeID").alias("team_id"), F.col("home_adj").alias("adj_scored"), F.col("away_adj").alias("adj_conceded")),
                F.struct(F.col("awayID").alias("team_id"), F.col("away_adj").alias("adj_scored"), F.col("home_adj").alias("adj_conceded")),
            )
        ),
    ).groupBy("_SEASON_ID", "team_id").agg(F.sum("adj_scored").alias("adj_scored"), F.sum("adj_conceded").alias("adj_conceded"))
    return ranked.join(sides, ["_SEASON_ID", "team_id"], "left").select(
        "_SEASON_ID", "team_id", "position", "points", "scored", "conceded",
        F.coalesce("adj_scored", F.lit(0.0)).alias("adj_scored"),
        F.coalesce("adj_conceded", F.lit(0.0)).alias("adj_conceded"),
    )


def group_entries(standing_tables: DataFrame) -> DataFrame:
    """Distinct (season, group, team) entries of the standings feed."""
    rounds = standing_tables.select("_SEASON_ID", F.explode("specific_tables").alias("r"))
    groups = rounds.select("_SEASON_ID", F.explode("r.groups").alias("g"))
    entries = groups.select("_SEASON_ID", F.col("g.name").alias("group"), F.explode("g.table.id").alias("team_id"))
    return matches.newest_per_key(
        entries.filter(F.col("team_id").isNotNull()), ["_SEASON_ID", "team_id"], [F.col("group").asc_nulls_last()]
    )


def rank_across_groups(spark: SparkSession, root: str) -> DataFrame:
    """Rank every grouped team within its group, then across the groups of its season."""
    f = common.feeds(spark, root)
    groups = group_entries(f.standing_tables)
    done = common.completed_matches(f).join(
        groups.select("_SEASON_ID", F.col("team_id").alias("homeID"), "group"), ["_SEASON_ID", "homeID"]
    )
    keys = ["_SEASON_ID", "group"]
    # A match between two groups gives its away team a row in the home team's
    # group too; only the row in its own group counts. League groups have no name.
    table = standings.standings(done, keys).select(F.col("_SEASON_ID").alias("_season"), F.col("group").alias("_group"), F.col("team_id").alias("_team"), "*").drop(*keys, "team_id")
    own = (F.col("_SEASON_ID") == F.col("_season")) & (F.col("team_id") == F.col("_team")) & F.col("group").eqNullSafe(F.col("_group"))
    full = groups.join(table, own, "left").drop("_season", "_group", "_team").fillna(
        0, ["played", "wins", "draws", "losses", "scored", "conceded", "goal_difference", "points"]
    )
    ranked = standings.rank_standings(full, keys)
    return standings.rank_across_groups(ranked, SEASON).select("_SEASON_ID", "group", "team_id", "position", "overall")


def most_recent_results(spark: SparkSession, root: str, as_of: int = AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` most recent completed matches of the five days up to ``as_of``."""
    f = common.feeds(spark, root)
    recent = common.completed_matches(f).filter(
        (F.col("date_unix") > F.lit(as_of - 5 * 86400)) & (F.col("date_unix") <= F.lit(as_of))
    )
    top = recent.orderBy(F.col("date_unix").desc(), F.col("id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("date_unix").desc(), F.col("id").asc())).alias("position"),
        "id", "date_unix", "homeID", "awayID", "homeGoalCount", "awayGoalCount", "_NAME",
    )


def seasons_with_late_data(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    f = common.feeds(spark, root)
    return entities.seasons_with_late_data(common.current_matches(f), as_of)


def recent_seasons(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    f = common.feeds(spark, root)
    return entities.recent_seasons(f.competition_list, as_of)


def load_odds_captures(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate odds captures and merge each once, with its nested markets,
    into the table under ``target``; returns a summary row per stored capture."""
    out = target or work_dir(spark, "odds_captures")
    feed = read_table(spark, root, "odds_captures", schemas.ODDS_CAPTURES)
    return landing.capture_summary(landing.land_odds_captures(feed, f"{out}/current", f"{out}/quarantine"))


def flatten_odds(spark: SparkSession, root: str) -> DataFrame:
    return odds.flatten_odds(common.feeds(spark, root).odds_captures)


def pivot_odds(spark: SparkSession, root: str) -> DataFrame:
    return odds.pivot_odds(odds.flatten_odds(common.feeds(spark, root).odds_captures))


def clean_odds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flat odds table, stored under ``target`` in full replacement."""
    f = common.feeds(spark, root)
    return replace_table(common.clean_odds(f), f"{target or work_dir(spark, 'clean_odds')}/clean_odds")


def latest_odds(spark: SparkSession, root: str) -> DataFrame:
    return common.latest_odds(common.feeds(spark, root))


def current_odds(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return odds.current_odds(f.odds_captures, common.clean_odds(f))


def handicap_lines(spark: SparkSession, root: str) -> DataFrame:
    return odds.handicap_lines(common.feeds(spark, root).odds_captures)


def final_scores(spark: SparkSession, root: str) -> DataFrame:
    return odds.final_scores(common.feeds(spark, root).result_feed)


def enrich_odds(spark: SparkSession, root: str) -> DataFrame:
    """Newest odds of each match with stats-feed team ids and display order."""
    f = common.feeds(spark, root)
    xw = f.team_crosswalk.filter(F.col("hkjc_id").isNotNull()).groupBy("hkjc_id").agg(
        F.min("footystats_id").alias("footystats_id")
    )
    lx = entities.clean_league_crosswalk(f.league_crosswalk).filter(F.col("hkjc_id").isNotNull())
    lx = matches.newest_per_key(lx, ["hkjc_id"], [F.col("display_order").asc_nulls_last(), F.col("footystats_id").asc()])
    cap = common.newest_captures(f).select(
        "id",
        F.col("kickOffTime").alias("kick_off_time"),
        F.col("tournament.code").alias("tournament_id"),
        F.col("homeTeam.id").alias("home_id"),
        F.col("awayTeam.id").alias("away_id"),
    )
    home = xw.select(F.col("hkjc_id").alias("home_id"), F.col("footystats_id").alias("home_footystats_id"))
    away = xw.select(F.col("hkjc_id").alias("away_id"), F.col("footystats_id").alias("away_footystats_id"))
    lg = lx.select(F.col("hkjc_id").alias("tournament_id"), F.col("display_order").alias("_order"))
    return (
        cap.join(home, "home_id", "left")
        .join(away, "away_id", "left")
        .join(lg, "tournament_id", "left")
        .select(
            "id", "kick_off_time", "tournament_id", "home_id", "away_id", "home_footystats_id", "away_footystats_id",
            F.coalesce(F.col("_order"), F.lit(entities.DEFAULT_DISPLAY_ORDER)).alias("display_order"),
        )
    )


def union_fixtures(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    f = common.feeds(spark, root)
    return odds.union_fixtures(common.newest_captures(f), common.current_matches(f), as_of)


def load_team_crosswalk(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The distinct rows of the manual team crosswalk.

    Rows without a stats id are stored under ``target`` in ``quarantine``, and
    ids with several different rows in ``conflicts``.
    """
    good, bad, conflicts = landing.team_crosswalk_checked(read_table(spark, root, "team_crosswalk", schemas.TEAM_CROSSWALK))
    out = target or work_dir(spark, "team_crosswalk")
    replace_table(bad, f"{out}/quarantine")
    replace_table(conflicts, f"{out}/conflicts")
    return good


def load_league_crosswalk(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The distinct cleaned rows of the manual competition crosswalk; rows
    without a name are stored under ``target`` in ``quarantine``."""
    good, bad = landing.league_crosswalk_checked(read_table(spark, root, "league_crosswalk", schemas.LEAGUE_CROSSWALK))
    replace_table(bad, f"{target or work_dir(spark, 'league_crosswalk')}/quarantine")
    return good


def local_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Kick-off of every match as Hong Kong local time, ``YYYY-MM-DD HH:MM``."""
    return common.current_matches(common.feeds(spark, root)).select("id", common.local_label(F.col("date_unix")).alias("kick_off"))


# Reference SQL (DuckDB dialect) over the landed tables registered as views,
# used by the tests to check the jobs above.
CURRENT_MATCHES_SQL = "SELECT * FROM match_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY _LANDED DESC) = 1"

LEAGUE_STANDINGS_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL}),
done AS (SELECT * FROM cur WHERE status = 'complete'),
sides AS (
  SELECT _SEASON_ID, homeID AS team_id, homeGoalCount AS s, awayGoalCount AS c FROM done
  UNION ALL
  SELECT _SEASON_ID, awayID AS team_id, awayGoalCount AS s, homeGoalCount AS c FROM done
)
SELECT _SEASON_ID, team_id, count(*) AS played,
       sum(CASE WHEN s > c THEN 1 ELSE 0 END) AS wins,
       sum(CASE WHEN s = c THEN 1 ELSE 0 END) AS draws,
       sum(CASE WHEN s < c THEN 1 ELSE 0 END) AS losses,
       sum(s) AS scored, sum(c) AS conceded, sum(s) - sum(c) AS goal_difference,
       3 * sum(CASE WHEN s > c THEN 1 ELSE 0 END) + sum(CASE WHEN s = c THEN 1 ELSE 0 END) AS points
FROM sides GROUP BY _SEASON_ID, team_id
"""

FINAL_SCORES_SQL = """
WITH newest AS (SELECT * FROM result_feed QUALIFY _DATE = max(_DATE) OVER (PARTITION BY id)),
entries AS (
  SELECT id, u.r.homeResult AS h, u.r.awayResult AS a
  FROM newest, unnest(results) AS u(r)
  WHERE u.r.stageId = 5 AND u.r.resultType = 1 AND u.r.homeResult IS NOT NULL AND u.r.awayResult IS NOT NULL
)
SELECT id, h AS home_score, a AS away_score FROM entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY h DESC, a DESC) = 1
"""

SEASONS_WITH_LATE_DATA_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL})
SELECT DISTINCT _COUNTRY, _NAME, _YEAR, _SEASON_ID FROM cur
WHERE date_unix > {AS_OF} - 259200
  AND ((status = 'incomplete' AND date_unix < {AS_OF}) OR (status = 'complete' AND total_xg = 0))
"""

MOST_RECENT_RESULTS_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL})
SELECT row_number() OVER (ORDER BY date_unix DESC, id) AS position,
       id, date_unix, homeID, awayID, homeGoalCount, awayGoalCount, _NAME
FROM cur
WHERE status = 'complete' AND date_unix > {AS_OF} - 432000 AND date_unix <= {AS_OF}
ORDER BY date_unix DESC, id LIMIT 100
"""

RECENT_SEASONS_SQL = """
SELECT name, country, u.s.id AS season_id, u.s.year AS year
FROM competition_list, unnest(season) AS u(s)
WHERE regexp_matches(u.s.year, '[0-9]{4}$') AND CAST(right(u.s.year, 4) AS INTEGER) >= 2026 - 5
"""

PIVOT_ODDS_SQL = """
WITH flat AS (
  SELECT id, p.oddsType AS odds_type, l.condition AS condition, c.str AS outcome, c.currentOdds AS price
  FROM odds_captures, unnest(foPools) AS u(p), unnest(p.lines) AS v(l), unnest(l.combinations) AS w(c)
  WHERE status = 'PREEVENT' AND l.status = 'AVAILABLE'
)
SELECT id,
  max(CASE WHEN odds_type = 'HAD' AND outcome = 'H' THEN price END) AS HAD_H,
  max(CASE WHEN odds_type = 'HAD' AND outcome = 'D' THEN price END) AS HAD_D,
  max(CASE WHEN odds_type = 'HAD' AND outcome = 'A' THEN price END) AS HAD_A,
  max(CASE WHEN odds_type = 'HDC' AND outcome = 'H' THEN price END) AS HDC_H,
  max(CASE WHEN odds_type = 'HDC' AND outcome = 'A' THEN price END) AS HDC_A,
  max(CASE WHEN odds_type = 'HDC' THEN condition END) AS handicap
FROM flat GROUP BY id
"""

"""Rating reports, as-of lookups, the fixture and results boards and the
staking backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.poisson import with_outcome_probabilities
from matchday.operators import betting, matches, odds, ratings
from matchday.operators.ranks import with_rank
from matchday.plans import common
from matchday.plans.feeds import most_recent_results
from matchday.session import AS_OF

TYPE = ["_TYPE"]
VERSION = "_DATE_UNIX"


def latest_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.latest_snapshot(common.feeds(spark, root).rating_snapshots, TYPE, VERSION)


def lagged_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.lagged_snapshot(common.feeds(spark, root).rating_snapshots, TYPE, VERSION)


def power_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.power_ratings(latest_team_ratings(spark, root))


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rank_movement(latest_team_ratings(spark, root), lagged_team_ratings(spark, root))


def _leaderboard(spark: SparkSession, root: str, kind: str, keep_new: bool) -> DataFrame:
    f = common.feeds(spark, root)
    teams = common.master_teams(f).filter((F.col("type") == kind) & F.col("in_team_rating"))
    snaps = f.rating_snapshots
    current = ratings.latest_snapshot(snaps, TYPE, VERSION).filter(F.col("_TYPE") == kind)
    previous = ratings.lagged_snapshot(snaps, TYPE, VERSION).filter(F.col("_TYPE") == kind)
    cols = ["footystats_id", "name", "solver_id"] + (["league_name"] if keep_new else [])
    return ratings.leaderboard(teams.select(*cols), current, previous, keep_new)


def club_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Individually rated clubs by power rating, with league and 7-day movement."""
    return _leaderboard(spark, root, "Club", keep_new=True)


def international_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rated national teams by power rating; teams new this week drop out."""
    return _leaderboard(spark, root, "International", keep_new=False)


def _newest_ratings(f) -> tuple[DataFrame, DataFrame]:
    snaps = ratings.unique_ratings(ratings.latest_snapshot(f.rating_snapshots, TYPE, VERSION))
    divs = ratings.unique_divisions(ratings.latest_snapshot(f.division_snapshots, TYPE, VERSION))
    return snaps, divs


def expected_goals_frame(f, floor: float | None) -> DataFrame:
    """Newest odds fixtures with both sides' newest ratings and scoring rates."""
    fx = common.odds_fixtures(f).withColumn("type", F.col("league_type"))
    snaps, divs = _newest_ratings(f)
    return ratings.expected_goals(fx, snaps, divs, floor)


def expected_goals(spark: SparkSession, root: str, floor: float | None = 0.2) -> DataFrame:
    f = common.feeds(spark, root)
    return expected_goals_frame(f, floor).select("id", "home_exp", "away_exp")


def individually_rated(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return common.individually_rated(common.odds_fixtures(f)).select(
        "id", "home_sid", "away_sid", F.col("home_type").alias("type")
    ).withColumnRenamed("home_sid", "home_solver_id").withColumnRenamed("away_sid", "away_solver_id")


def _match_events(f) -> DataFrame:
    leagues = common.master_leagues(f)
    teams = common.master_teams(f, leagues)
    done = matches.completed(common.current_matches(f)).select("id", "homeID", "awayID", "_NAME", "date_unix")
    home = teams.select(F.col("footystats_id").alias("homeID"), F.col("solver_id").alias("home_sid"))
    away = teams.select(F.col("footystats_id").alias("awayID"), F.col("solver_id").alias("away_sid"))
    lg = leagues.select(F.col("footystats_name").alias("_NAME"), F.col("type").alias("league_type"), "division")
    return (
        done.join(home, "homeID").join(away, "awayID").join(lg, "_NAME")
        .select("id", F.col("date_unix").alias("t"), F.col("league_type").alias("team_type"), "league_type",
                "division", "home_sid", "away_sid")
    )


def ratings_before_match(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return ratings.as_of_ratings(_match_events(f), f.rating_snapshots, f.division_snapshots, strict=True)


def _quote_events(f) -> DataFrame:
    fx = common.odds_fixtures(f)
    return fx.select(
        "id", "t", F.col("home_type").alias("team_type"), "league_type", "division", "home_sid", "away_sid"
    ).filter(F.col("team_type").isNotNull())


def ratings_at_quote(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return ratings.as_of_ratings(_quote_events(f), f.rating_snapshots, f.division_snapshots, strict=False)


def _priced_fixtures(f) -> DataFrame:
    """Individually rated newest fixtures with unfloored rates, prices and probabilities."""
    exp = expected_goals_frame(f, None)
    rated = common.individually_rated(exp)
    prices = common.latest_odds(f).select("id", "handicap", "HDC_H", "HDC_A")
    priced = rated.select("id", "home_exp", "away_exp").join(prices, "id")
    return betting.with_probabilities(priced, "home_exp", "away_exp", "handicap")


def kelly_stakes(spark: SparkSession, root: str) -> DataFrame:
    f = common.feeds(spark, root)
    return betting.kelly_stakes(_priced_fixtures(f)).select(
        "id", "side", "handicap", "price", "win", "draw", "loss", "kelly"
    )


def value_bets(spark: SparkSession, root: str) -> DataFrame:
    """Positive-Kelly handicap bets on the current board, largest first."""
    f = common.feeds(spark, root)
    stakes = betting.kelly_stakes(_priced_fixtures(f))
    board = odds.current_odds(f.odds_captures, common.clean_odds(f)).select("id", "kick_off_time", "tournament_id")
    labels = F.create_map(*[F.lit(x) for kv in betting.SIDE_LABELS.items() for x in kv])
    bets = stakes.join(board, "id").withColumn("pick", labels[F.col("side")])
    placed = with_rank(bets, "kelly", 0.001, "position", then=(F.col("id"), F.col("side")))
    return placed.select(
        "position", "id", "kick_off_time", "tournament_id", "pick", "handicap",
        "price", "kelly",
    )


def _settled(f) -> DataFrame:
    fixtures = common.latest_odds(f).select("id", "handicap")
    return betting.settle_bets(fixtures, odds.final_scores(f.result_feed))


def settle_bets(spark: SparkSession, root: str) -> DataFrame:
    return _settled(common.feeds(spark, root))


def _historical_bets(f) -> DataFrame:
    """Positive-Kelly sides of settled fixtures priced with the ratings in force at the quote."""
    fx = common.individually_rated(common.odds_fixtures(f))
    at_quote = ratings.as_of_ratings(
        fx.select("id", "t", F.col("home_type").alias("team_type"), "league_type", "division", "home_sid", "away_sid"),
        f.rating_snapshots,
        f.division_snapshots,
        strict=False,
    )
    rated = at_quote.join(fx.select("id", "h"), "id")
    rated = ratings.with_expected_goals(rated, None)
    prices = common.latest_odds(f).select("id", "HDC_H", "HDC_A")
    settled = _settled(f).select("id", "handicap", "home_result", "away_result")
    priced = rated.select("id", "home_exp", "away_exp").join(settled, "id").join(prices, "id")
    priced = betting.with_probabilities(priced, "home_exp", "away_exp", "handicap")
    stakes = betting.kelly_stakes(priced)
    return stakes.withColumn(
        "result", F.when(F.col("side") == "home", F.col("home_result")).otherwise(F.col("away_result"))
    ).select("id", "side", "kelly", "price", "result")


def stake_grid(spark: SparkSession, root: str) -> DataFrame:
    return betting.stake_grid(_historical_bets(common.feeds(spark, root)))


def bankroll_growth(spark: SparkSession, root: str) -> DataFrame:
    return betting.bankroll_growth(betting.stake_grid(_historical_bets(common.feeds(spark, root))))


def best_divisor(spark: SparkSession, root: str) -> DataFrame:
    return betting.best_divisor(bankroll_growth(spark, root)).select("divisor", "bankroll")


def kelly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whole staking backtest: the Kelly divisor from 10 to 30 that grew the bankroll most."""
    return betting.best_divisor(bankroll_growth(spark, root)).select("divisor", "bankroll", "bets")


def outcome_probabilities_grid(spark: SparkSession, root: str) -> DataFrame:
    """Win, draw and loss for every handicap on offer over a grid of scoring rates."""
    f = common.feeds(spark, root)
    conditions = odds.handicap_lines(f.odds_captures).select("condition")
    conditions = conditions.unionByName(spark.range(1).select(F.lit("0").alias("condition"))).distinct()
    grid = [0.5, 1.0, 1.37, 2.5]
    rates = F.array(*[F.lit(r) for r in grid])
    rows = conditions.select(
        "condition", F.explode(rates).alias("home_rate")
    ).select("condition", "home_rate", F.explode(rates).alias("away_rate"))
    return with_outcome_probabilities(rows, F.col("home_rate"), F.col("away_rate"), F.col("condition"))


def fixture_board(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Current odds fixtures and unplayed stats matches up to three days ahead,
    with the newest ratings, floored scoring rates, probabilities and prices.

    Stats matches are kept when a side is a Hong Kong team or the league has
    a manual display order, as on the published board.
    """
    f = common.feeds(spark, root)
    leagues = common.master_leagues(f)
    teams = common.master_teams(f, leagues)
    snaps = ratings.unique_ratings(ratings.latest_snapshot(f.rating_snapshots, TYPE, VERSION))
    divs = ratings.unique_divisions(ratings.latest_snapshot(f.division_snapshots, TYPE, VERSION))
    board = odds.current_odds(f.odds_captures, common.clean_odds(f))
    fx_odds = common.odds_fixtures(f).join(board.select("id", "kick_off_time", "tournament_id", *odds.PRICE_COLUMNS), "id")
    odds_rows = fx_odds.select(
        F.lit("odds").alias("source"), "id", F.col("kick_off_time").alias("kick_off"), "tournament_id",
        F.col("league_type").alias("type"), "division", "home_sid", "away_sid", "h", *odds.PRICE_COLUMNS,
    )
    cur = common.current_matches(f).filter(
        (F.col("status") == "incomplete") & (F.col("date_unix") <= F.lit(as_of + 3 * 86400))
    )
    home = teams.select(F.col("footystats_id").alias("homeID"), F.col("solver_id").alias("home_sid"), F.col("country").alias("_hc"))
    away = teams.select(F.col("footystats_id").alias("awayID"), F.col("solver_id").alias("away_sid"), F.col("country").alias("_ac"))
    lg = leagues.select(F.col("footystats_name").alias("_NAME"), F.col("type").alias("type"), "division", "is_manual")
    stats_rows = (
        cur.join(home, "homeID", "left").join(away, "awayID", "left").join(lg, "_NAME", "left")
        .filter((F.col("_hc") == "Hong Kong") | (F.col("_ac") == "Hong Kong") | F.coalesce(F.col("is_manual"), F.lit(False)))
        .select(
            F.lit("stats").alias("source"), "id", F.timestamp_seconds("date_unix").alias("kick_off"),
            F.lit(None).cast("string").alias("tournament_id"), "type", "division", "home_sid", "away_sid",
            (F.lit(1) - F.col("no_home_away")).cast("int").alias("h"),
            *[F.lit(None).cast("double").alias(c) for c in odds.PRICE_COLUMNS[:-1]],
            F.lit(None).cast("string").alias("handicap"),
        )
    )
    fixtures = odds_rows.unionByName(stats_rows)
    rated = ratings.expected_goals(fixtures, snaps, divs, floor=0.2)
    power = ratings.power_ratings(snaps)
    for side in ("home", "away"):
        own = power.select("type", F.col("id").alias(f"{side}_sid"), F.round("rating", 1).alias(f"{side}_rating"))
        rated = rated.join(own, ["type", f"{side}_sid"], "left")
    probs = with_outcome_probabilities(rated, F.col("home_exp"), F.col("away_exp"), F.lit("0"))
    return probs.select(
        "source", "id", "kick_off", common.local_label(F.unix_seconds("kick_off")).alias("local_kick_off"), "tournament_id",
        "home_sid", "away_sid", "home_rating", "away_rating",
        F.round("home_exp", 2).alias("home_exp"), F.round("away_exp", 2).alias("away_exp"),
        F.round("win", 3).alias("p_home"), F.round("draw", 3).alias("p_draw"),
        F.round("loss", 3).alias("p_away"), *odds.PRICE_COLUMNS,
    )


def results_board(spark: SparkSession, root: str, as_of: int = AS_OF, k: int = 100) -> DataFrame:
    """The latest completed matches with adjusted goals and the pre-match
    probabilities from the ratings in force before kick-off."""
    f = common.feeds(spark, root)
    recent = most_recent_results(spark, root, as_of, k)
    adj = matches.adjusted_goals(
        common.completed_matches(f).join(recent.select("id"), "id", "left_semi")
    ).select("id", "home_adj", "away_adj", "home_avg", "away_avg")
    events = _match_events(f).join(recent.select("id"), "id", "left_semi")
    before = ratings.as_of_ratings(events, f.rating_snapshots, f.division_snapshots, strict=True)
    cur = common.current_matches(f).select("id", (F.lit(1) - F.col("no_home_away")).alias("h"))
    rated = ratings.with_expected_goals(before.join(cur, "id"), 0.2)
    probs = with_outcome_probabilities(rated, F.col("home_exp"), F.col("away_exp"), F.lit("0"))
    pre = probs.select(
        "id", "version", F.round("win", 3).alias("p_home"), F.round("draw", 3).alias("p_draw"),
        F.round("loss", 3).alias("p_away"),
    )
    return (
        recent.join(adj, "id", "left").join(pre, "id", "left")
        .select(
            "position", "id", "date_unix", "_NAME", "homeID", "awayID", "homeGoalCount", "awayGoalCount",
            F.round("home_adj", 2).alias("home_adj"), F.round("away_adj", 2).alias("away_adj"),
            F.round("home_avg", 2).alias("home_avg"), F.round("away_avg", 2).alias("away_avg"),
            "version", "p_home", "p_draw", "p_away",
        )
    )


# Reference SQL (DuckDB dialect) used by the tests.
LATEST_TEAM_RATINGS_SQL = """
SELECT id, offence, defence, _TYPE, _DATE_UNIX FROM rating_snapshots
QUALIFY _DATE_UNIX = max(_DATE_UNIX) OVER (PARTITION BY _TYPE)
"""

LAGGED_TEAM_RATINGS_SQL = """
WITH eligible AS (
  SELECT * FROM rating_snapshots
  WHERE _DATE_UNIX <= (SELECT max(_DATE_UNIX) FROM rating_snapshots) - 604800
)
SELECT id, offence, defence, _TYPE, _DATE_UNIX FROM eligible
QUALIFY _DATE_UNIX = max(_DATE_UNIX) OVER (PARTITION BY _TYPE)
"""

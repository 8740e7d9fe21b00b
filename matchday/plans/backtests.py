"""Jobs that hold past probabilities, prices and results against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.poisson import with_outcome_probabilities
from matchday.operators import backtests, odds, ratings
from matchday.plans import boards, common, feeds


def probability_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the model's probabilities from the ratings in force before each match, next to the feed's prices."""
    f = common.feeds(spark, root)
    played = common.current_matches(f).select(
        "id", "_NAME", "homeGoalCount", "awayGoalCount", "odds_ft_1", "odds_ft_x", "odds_ft_2", (1 - F.col("no_home_away")).alias("h"))
    before = boards.ratings_before_match(spark, root).fillna(0.0, ["home_adv"])
    return backtests.probability_scores(ratings.with_expected_goals(before.join(played, "id"), 0.2))


def value_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """When value bets are best placed: every capture priced with the ratings in force at its time."""
    f = common.feeds(spark, root)
    rated = common.individually_rated(common.odds_fixtures(f)).select("id")
    captures = f.odds_captures.filter("status = 'PREEVENT'").join(rated, "id", "left_semi")
    event = F.struct("id", "t", "h").alias("id")
    quoted = common.odds_fixtures(f, captures.dropDuplicates(["id", "_TIMESTAMP"])).filter("home_type is not null").select(
        event, "t", F.col("home_type").alias("team_type"), "league_type", "division", "home_sid", "away_sid")
    known = ratings.as_of_ratings(quoted, f.rating_snapshots, f.division_snapshots, strict=False)
    rates = ratings.with_expected_goals(known.select("id.*", *[c for c in known.columns if c != "id"]), 0.2)
    chances = with_outcome_probabilities(rates, F.col("home_exp"), F.col("away_exp"), F.lit("0"))
    return backtests.value_by_lead_time(backtests.match_prices(captures), chances, odds.final_scores(f.result_feed))


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """Odds matches with both teams mapped, beside the stats match of the same sides, to find missing and wrong results."""
    f = common.feeds(spark, root)
    fixtures = feeds.enrich_odds(spark, root).filter("home_footystats_id is not null and away_footystats_id is not null").select(
        "id", F.col("home_footystats_id").alias("home"), F.col("away_footystats_id").alias("away"), F.col("kick_off_time").alias("kick_off"))
    matches = common.current_matches(f).select(
        F.col("id").alias("match_id"), F.col("homeID").alias("home"), F.col("awayID").alias("away"), "date_unix", "status", "homeGoalCount", "awayGoalCount")
    return backtests.reconciled(fixtures, matches, odds.final_scores(f.result_feed))

"""Odds-feed operators: unnesting markets, best prices and newest captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators.matches import newest_per_key

# Tournaments left off the current board: second-tier qualifiers, club
# friendlies and cups.
BOARD_EXCLUDED_TOURNAMENTS = ["E2Q", "CLB", "CUP"]
# Home sides whose Chinese name marks an Olympic, women's or under-2x team.
EXCLUDED_SIDE_PATTERNS = ["%奧足", "%女足", "%U2_"]


def flatten_odds(captures: DataFrame) -> DataFrame:
    """One row per priced outcome of every available line of pre-match captures."""
    pools = captures.filter(F.col("status") == "PREEVENT").select(
        "id", "_TIMESTAMP", F.explode("foPools").alias("pool")
    )
    lines = pools.select(
        "id", "_TIMESTAMP", F.col("pool.oddsType").alias("odds_type"), F.explode("pool.lines").alias("line")
    ).filter(F.col("line.status") == "AVAILABLE")
    return lines.select(
        "id",
        "_TIMESTAMP",
        "odds_type",
        F.col("line.condition").alias("condition"),
        F.explode("line.combinations").alias("c"),
    ).select(
        "id", "_TIMESTAMP", "odds_type", "condition", F.col("c.str").alias("outcome"), F.col("c.currentOdds").alias("price")
    )


def pivot_odds(flat: DataFrame) -> DataFrame:
    """Best prices per match id over all captures and lines.

    Conditional maxima instead of ``pivot`` keep this a single partial and
    final hash aggregation with a fixed output schema.
    """

    def best(odds_type: str, outcome: str) -> Column:
        hit = (F.col("odds_type") == odds_type) & (F.col("outcome") == outcome)
        return F.max(F.when(hit, F.col("price"))).alias(f"{odds_type}_{outcome}")

    return flat.groupBy("id").agg(
        best("HAD", "H"),
        best("HAD", "D"),
        best("HAD", "A"),
        best("HDC", "H"),
        best("HDC", "A"),
        F.max(F.when(F.col("odds_type") == "HDC", F.col("condition"))).alias("handicap"),
    )


PRICE_COLUMNS = ["HAD_H", "HAD_D", "HAD_A", "HDC_H", "HDC_A", "handicap"]


def home_advantage(venue: Column) -> Column:
    """1 when the match is at the home side's ground (no venue code), else 0."""
    return F.when(venue["code"].isNull(), F.lit(1)).otherwise(F.lit(0))


def clean_odds(captures: DataFrame) -> DataFrame:
    """Every capture of a priced match, flattened, with the match's best prices."""
    prices = pivot_odds(flatten_odds(captures))
    return captures.join(prices, "id").select(
        "id",
        F.col("kickOffTime").alias("kick_off_time"),
        "sequence",
        F.col("homeTeam.id").alias("home_id"),
        F.col("homeTeam.name_ch").alias("home_name"),
        F.col("homeTeam.name_en").alias("home_name_en"),
        F.col("awayTeam.id").alias("away_id"),
        F.col("awayTeam.name_ch").alias("away_name"),
        F.col("awayTeam.name_en").alias("away_name_en"),
        F.col("tournament.code").alias("tournament_id"),
        F.col("tournament.name_ch").alias("tournament_name"),
        home_advantage(F.col("venue")).alias("home_adv"),
        *PRICE_COLUMNS,
        F.col("updateAt").alias("update_at"),
        "_TIMESTAMP",
    )


def newest_capture(df: DataFrame) -> DataFrame:
    """One row per odds match id: the capture with the greatest ``_TIMESTAMP``."""
    return newest_per_key(df, ["id"], [F.col("_TIMESTAMP").desc()])


def latest_odds(clean: DataFrame) -> DataFrame:
    return newest_capture(clean).select(
        "id", "kick_off_time", "home_id", "away_id", "tournament_id", "tournament_name", "home_adv",
        *PRICE_COLUMNS, "update_at", "_TIMESTAMP",
    )


def current_odds(captures: DataFrame, clean: DataFrame) -> DataFrame:
    """Priced matches of the newest capture run, minus excluded tournaments and sides."""
    newest = captures.agg(F.max("_TIMESTAMP").alias("_T"))
    excluded_side = F.lit(False)
    for pattern in EXCLUDED_SIDE_PATTERNS:
        excluded_side = excluded_side | F.coalesce(F.col("home_name").like(pattern), F.lit(False))
    return (
        clean.join(F.broadcast(newest), F.col("_TIMESTAMP") == F.col("_T"))
        .filter(~F.coalesce(F.col("tournament_id").isin(BOARD_EXCLUDED_TOURNAMENTS), F.lit(False)))
        .filter(~excluded_side)
        .select("id", "kick_off_time", "home_id", "away_id", "tournament_id", "home_adv", *PRICE_COLUMNS)
        .dropDuplicates()
    )


def handicap_lines(captures: DataFrame) -> DataFrame:
    """Each distinct handicap condition split into its one or two numeric lines."""
    conditions = (
        captures.select(F.explode("foPools").alias("pool"))
        .filter(F.col("pool.oddsType") == "HDC")
        .select(F.explode("pool.lines.condition").alias("condition"))
        .filter(F.col("condition").isNotNull())
        .distinct()
    )
    parts = F.split(F.col("condition"), "/")
    return conditions.select(
        "condition",
        F.get(parts, 0).try_cast("double").alias("line1"),
        F.get(parts, 1).try_cast("double").alias("line2"),
    )


def final_scores(results: DataFrame) -> DataFrame:
    """Full-time scores from the newest result day of each odds match."""
    newest_day = results.groupBy("id").agg(F.max("_DATE").alias("_DATE"))
    entries = (
        results.join(newest_day, ["id", "_DATE"], "left_semi")
        .select("id", F.inline("results"))
        .filter((F.col("stageId") == 5) & (F.col("resultType") == 1))
        .filter(F.col("homeResult").isNotNull() & F.col("awayResult").isNotNull())
    )
    best = entries.groupBy("id").agg(F.max(F.struct("homeResult", "awayResult")).alias("s"))
    return best.select("id", F.col("s.homeResult").alias("home_score"), F.col("s.awayResult").alias("away_score"))


def union_fixtures(latest_captures: DataFrame, current: DataFrame, as_of: int, days_ahead: int = 3) -> DataFrame:
    """Newest odds captures plus unplayed stats matches up to ``days_ahead`` after ``as_of``.

    Both feeds are appended as they are; a fixture present in both appears
    twice, once per source.
    """
    odds_rows = latest_captures.select(
        F.lit("odds").alias("source"),
        "id",
        F.col("kickOffTime").alias("kick_off"),
        F.col("homeTeam.id").alias("home_id"),
        F.col("awayTeam.id").alias("away_id"),
        home_advantage(F.col("venue")).cast("long").alias("home_adv"),
    )
    stats_rows = current.filter(
        (F.col("status") == "incomplete") & (F.col("date_unix") <= F.lit(as_of + days_ahead * 86400))
    ).select(
        F.lit("stats").alias("source"),
        "id",
        F.timestamp_seconds("date_unix").alias("kick_off"),
        F.col("homeID").alias("home_id"),
        F.col("awayID").alias("away_id"),
        (F.lit(1) - F.col("no_home_away")).cast("long").alias("home_adv"),
    )
    return odds_rows.unionByName(stats_rows)

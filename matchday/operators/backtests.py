"""How past probabilities, prices and landed results compare with what happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.poisson import with_outcome_probabilities

OUTCOMES = ["H", "D", "A"]
DAY = 86400


def _outcome(home: Column, away: Column) -> Column:
    return F.when(home > away, "H").when(home == away, "D").otherwise("A")


def probability_scores(matches: DataFrame) -> DataFrame:
    """Log loss and Brier score per ``_NAME``, of the model and of the feed's prices.

    ``matches`` has scoring rates ``home_exp, away_exp``, goals ``homeGoalCount,
    awayGoalCount`` and prices ``odds_ft_1, odds_ft_x, odds_ft_2``. Matches whose
    prices are not all finite and above 1 don't count.
    """
    prices = [F.col(c) for c in ("odds_ft_1", "odds_ft_x", "odds_ft_2")]
    priced = matches
    for price in prices:
        priced = priced.filter((price > 1) & (price < float("inf")))
    known = with_outcome_probabilities(priced, F.col("home_exp"), F.col("away_exp"), F.lit("0"))
    total = sum((1 / price for price in prices[1:]), 1 / prices[0])
    fair = F.array(*[1 / price / total for price in prices])
    actual = _outcome(F.col("homeGoalCount"), F.col("awayGoalCount"))
    happened = F.array(*[(actual == outcome).cast("double") for outcome in OUTCOMES])
    rows = known.select("_NAME", F.array("win", "draw", "loss").alias("model"), fair.alias("market"), happened.alias("happened"))

    def log_loss(name: str) -> Column:
        return F.avg(-F.log(F.aggregate(F.zip_with(name, "happened", lambda p, y: p * y), F.lit(0.0), lambda a, b: a + b))).alias(f"{name}_log_loss")

    def brier(name: str) -> Column:
        return F.avg(F.aggregate(F.zip_with(name, "happened", lambda p, y: (p - y) * (p - y)), F.lit(0.0), lambda a, b: a + b)).alias(f"{name}_brier")

    return rows.groupBy("_NAME").agg(
        F.count("*").alias("matches"), log_loss("model"), log_loss("market"), brier("model"), brier("market"))


def match_prices(captures: DataFrame) -> DataFrame:
    """``id, t, days_before, prices`` of every capture before kick-off: the best home, draw and away price on offer, or null."""
    lines = F.flatten(F.transform(F.filter("foPools", lambda pool: pool["oddsType"] == "HAD"), lambda pool: F.coalesce(pool["lines"], F.array())))
    open_ = F.filter(lines, lambda line: line["status"] == "AVAILABLE")
    offers = F.flatten(F.transform(open_, lambda line: F.coalesce(line["combinations"], F.array())))

    def best(outcome: str) -> Column:
        fit = F.filter("offers", lambda o: (o["str"] == outcome) & (o["currentOdds"] > 1) & (o["currentOdds"] < float("inf")))
        return F.array_max(F.transform(fit, lambda o: o["currentOdds"]))

    seconds = F.unix_seconds("_TIMESTAMP")
    return captures.filter("status = 'PREEVENT'").dropDuplicates(["id", "_TIMESTAMP"]).select(
        "id", seconds.alias("t"), F.floor((F.unix_seconds("kickOffTime") - seconds) / DAY).cast("int").alias("days_before"), offers.alias("offers")
    ).select("id", "t", "days_before", F.array(*[best(outcome) for outcome in OUTCOMES]).alias("prices"))


def value_by_lead_time(offers: DataFrame, chances: DataFrame, scores: DataFrame) -> DataFrame:
    """Edge over the closing price and profit of value bets, by whole days before kick-off.

    ``offers`` comes from :func:`match_prices`; ``chances`` has ``id, t`` and the
    probabilities ``win, draw, loss``; ``scores`` has final scores. A bet is a price
    that pays more than its probability asks for.
    """
    each = offers.select("id", "t", "days_before", F.posexplode("prices").alias("outcome", "price")).filter("price is not null")
    closing = each.groupBy("id", "outcome").agg(F.max_by("price", "t").alias("closing"))
    likely = chances.select("id", "t", F.posexplode(F.array("win", "draw", "loss")).alias("outcome", "p"))
    bets = each.join(likely, ["id", "t", "outcome"]).filter(F.col("p") * F.col("price") > 1).join(closing, ["id", "outcome"])
    ended = scores.select("id", F.array_position(F.array(*map(F.lit, OUTCOMES)), _outcome(F.col("home_score"), F.col("away_score"))).alias("actual"))
    paid = F.when(F.col("actual") == F.col("outcome") + 1, F.col("price") - 1).when(F.col("actual").isNotNull(), -1.0)
    return bets.join(ended, "id", "left").groupBy("days_before").agg(
        F.count("*").alias("bets"), F.avg(F.col("price") / F.col("closing") - 1).alias("edge"), F.count("actual").alias("settled"), F.avg(paid).alias("profit"))


def nearest_matches(fixtures: DataFrame, matches: DataFrame, within: int = DAY) -> DataFrame:
    """``id, match_id``: the match with the same sides nearest in time to each fixture, at most ``within`` seconds away.

    ``fixtures`` has ``id, home, away, kick_off`` (a timestamp) and ``matches`` has
    ``match_id, home, away, date_unix``. Both are dealt into spans of ``within``
    seconds and a fixture looks into three of them, so sides that meet often don't
    meet all their matches. Of equally near ones the smallest id is taken.
    """
    micros, span = F.unix_micros("kick_off"), within * 1_000_000
    there = matches.select("match_id", "home", "away", "date_unix", F.floor(F.col("date_unix") / within).alias("span"))
    here = fixtures.select("id", "home", "away", micros.alias("micros"), F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.floor(micros / span) + i)).alias("span"))
    apart = F.abs(F.col("micros") - F.col("date_unix") * 1_000_000)
    near = here.join(there, ["home", "away", "span"]).withColumn("apart", apart).filter(F.col("apart") <= span)
    return near.groupBy("id").agg(F.min(F.struct("apart", "match_id")).alias("best")).select("id", "best.match_id")


def reconciled(fixtures: DataFrame, matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Each odds match beside its stats match, with both final scores and a finding.

    ``matches`` also has ``status, homeGoalCount, awayGoalCount``; only complete
    ones have a score. See :func:`nearest_matches` for how they are linked.
    """
    ended = F.col("status") == "complete"
    counts = matches.select("match_id", F.when(ended, F.col("homeGoalCount")).alias("stats_home"), F.when(ended, F.col("awayGoalCount")).alias("stats_away"))
    odds = scores.select("id", F.col("home_score").alias("odds_home"), F.col("away_score").alias("odds_away"))
    joined = fixtures.select("id").join(nearest_matches(fixtures, matches), "id", "left").join(odds, "id", "left").join(counts, "match_id", "left")
    equal = (F.col("odds_home") == F.col("stats_home")) & (F.col("odds_away") == F.col("stats_away"))
    finding = F.when(F.col("match_id").isNull(), "unlinked").when(equal.isNull() | F.col("odds_away").isNull() | F.col("stats_away").isNull(), "missing").when(
        equal, "equal").otherwise("different")
    return joined.select("id", "match_id", "odds_home", "odds_away", "stats_home", "stats_away", finding.alias("finding"))

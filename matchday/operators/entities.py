"""Conformed competitions and teams across the stats feed, the odds feed and
the manual crosswalks, plus the audit lists that keep the crosswalks whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.names import clean_label, fold_accents, odds_name_key
from matchday.operators.matches import newest_per_key

QUALIFICATION_PREFIX = "International WC Qualification "
NATIONAL_TEAM_SUFFIX = " National Team"
# Competitions whose clubs are never rated individually.
UNRATED_LEAGUES = ["Mexico Ascenso MX"]
# A national team with no odds id is still rated when it is this country's.
HOME_COUNTRY = "Hong Kong"
DEFAULT_DISPLAY_ORDER = "31"
SEQUENCE_ORDER_PATTERN = r"\.\d+\.(\d+)\."


def clean_league_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk with a cleaned competition name; empty display codes become null."""
    return crosswalk.select(
        clean_label(F.col("footystats_id")).alias("footystats_id"),
        "name_ch",
        "hkjc_id",
        "transfermarkt_id",
        "is_simulate",
        F.when(F.col("display_order") == "", F.lit(None).cast("string"))
        .otherwise(F.col("display_order"))
        .alias("display_order"),
    )


def division_labels(seasons: DataFrame) -> DataFrame:
    """Country, plus the tier run together when tiers above 1 exist in that country."""
    top = seasons.groupBy("_COUNTRY").agg(F.max("division").alias("_max_div"))
    return seasons.join(top, "_COUNTRY", "left").withColumn(
        "division_label",
        F.when(
            F.coalesce((F.col("division") > 1) & (F.col("_max_div") > 1), F.lit(False)),
            F.concat(F.col("_COUNTRY"), F.col("division").cast("string")),
        ).otherwise(F.col("_COUNTRY")),
    ).drop("_max_div")


def national_team_seasons(teams: DataFrame) -> DataFrame:
    """Season ids in which at least one national team takes part."""
    return teams.filter(F.col("name").endswith(NATIONAL_TEAM_SUFFIX)).select("_SEASON_ID").distinct()


def classify_leagues(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """``International`` for international seasons with national teams, else ``Club``."""
    nat = national_team_seasons(teams).withColumn("_nat", F.lit(True))
    return seasons.join(nat, seasons["id"] == nat["_SEASON_ID"], "left").select(
        seasons["*"],
        F.when((F.col("_COUNTRY") == "International") & F.col("_nat").isNotNull(), F.lit("International"))
        .otherwise(F.lit("Club"))
        .alias("league_type"),
    )


def season_order() -> list[Column]:
    """Newest season first: end year, then start year, then season id."""
    return [
        F.expr("right(_YEAR, 4)").desc(),
        F.expr("left(_YEAR, 4)").desc(),
        F.col("id").desc(),
    ]


def latest_seasons(seasons: DataFrame) -> DataFrame:
    """Each competition's newest season row of ``season_info``."""
    return newest_per_key(seasons, ["_NAME"], season_order())


def master_leagues(seasons: DataFrame, teams: DataFrame, crosswalk: DataFrame, newest_captures: DataFrame) -> DataFrame:
    """One conformed row per competition.

    The odds side is first cut to one capture per tournament code (the newest
    update), so a code shared by thousands of matches never multiplies the
    season rows.
    """
    xw = clean_league_crosswalk(crosswalk)
    per_code = newest_per_key(
        newest_captures.select(
            F.col("tournament.code").alias("_code"),
            F.col("tournament.name_ch").alias("_t_name"),
            F.col("sequence").alias("_sequence"),
            F.col("updateAt").alias("_update_at"),
            F.col("id").alias("_odds_id"),
        ).filter(F.col("_code").isNotNull()),
        ["_code"],
        [F.col("_update_at").desc_nulls_last(), F.col("_odds_id").asc()],
    )
    labelled = classify_leagues(division_labels(seasons), teams)
    joined = labelled.join(xw, labelled["_NAME"] == xw["footystats_id"], "left").join(
        per_code, F.col("hkjc_id") == F.col("_code"), "left"
    )
    top = newest_per_key(
        joined,
        ["_NAME"],
        [
            F.expr("right(_YEAR, 4)").desc(),
            F.expr("left(_YEAR, 4)").desc(),
            F.col("_update_at").desc_nulls_last(),
            F.col("_odds_id").asc_nulls_last(),
            F.col("id").desc(),
        ],
    )
    seq_order = F.regexp_extract(F.col("_sequence"), SEQUENCE_ORDER_PATTERN, 1)
    return top.select(
        F.coalesce(F.col("_t_name"), F.col("name_ch"), F.col("_NAME")).alias("name"),
        F.col("_COUNTRY").alias("country"),
        F.col("league_type").alias("type"),
        F.col("division_label").alias("division"),
        F.coalesce(F.when(seq_order != "", seq_order), F.col("display_order")).alias("display_order"),
        F.coalesce((F.col("format") == "Domestic League") & (F.col("division") > 0), F.lit(False)).alias("is_league"),
        F.col("display_order").isNotNull().alias("is_manual"),
        F.coalesce(F.col("is_simulate"), F.lit(False)).alias("is_simulate"),
        F.col("id").alias("latest_season_id"),
        F.col("_YEAR").alias("latest_season_year"),
        F.col("_NAME").alias("footystats_name"),
        "hkjc_id",
        "transfermarkt_id",
    )


def master_teams(teams: DataFrame, team_crosswalk: DataFrame, odds_teams: DataFrame, leagues: DataFrame) -> DataFrame:
    """One conformed row per stats-feed team id.

    A team's rating key (``solver_id``) is its own id when it plays in a
    league's latest season, otherwise its country, so minor clubs share one
    pooled rating and national teams are keyed by country.
    """
    xw = team_crosswalk.dropDuplicates().select(
        F.col("footystats_id").alias("_xw_id"),
        F.col("hkjc_id").alias("_xw_hkjc"),
        "transfermarkt_id",
        F.col("name_ch").alias("_xw_name"),
    )
    ot = odds_teams.select(F.col("id").alias("hkjc_id"), F.col("name_ch").alias("_odds_name"))
    lg = leagues.filter(F.col("is_league")).select(
        F.col("latest_season_id").alias("_lg_season"),
        F.col("footystats_name").alias("league_name"),
        F.col("hkjc_id").alias("_lg_hkjc"),
        F.col("is_manual").alias("_lg_manual"),
        F.col("is_simulate").alias("_lg_simulate"),
    )
    is_qual = F.col("_NAME").startswith(QUALIFICATION_PREFIX)
    joined = (
        teams.join(xw, teams["id"] == xw["_xw_id"], "left")
        .join(ot, F.col("_xw_hkjc") == F.col("hkjc_id"), "left")
        .join(lg, F.col("_SEASON_ID") == F.col("_lg_season"), "left")
        .withColumn("_qual", is_qual)
        .withColumn("_has_league", F.col("_lg_season").isNotNull())
    )
    top = newest_per_key(
        joined,
        ["id"],
        [
            F.col("_qual").desc(),
            F.col("_has_league").desc(),
            F.col("_SEASON_ID").desc(),
            F.col("hkjc_id").asc_nulls_last(),
            F.col("transfermarkt_id").asc_nulls_last(),
            F.col("_xw_name").asc_nulls_last(),
        ],
    )
    league_rated = (
        (F.col("_lg_hkjc").isNotNull() | F.coalesce(F.col("_lg_manual"), F.lit(False)))
        & ~F.col("league_name").isin(UNRATED_LEAGUES)
    )
    return top.select(
        F.col("id").alias("footystats_id"),
        F.coalesce(F.col("_odds_name"), F.col("_xw_name"), F.col("name")).alias("name"),
        "country",
        F.when(F.col("_qual"), F.lit("International")).otherwise(F.lit("Club")).alias("type"),
        "hkjc_id",
        "transfermarkt_id",
        F.when(F.col("_has_league"), F.col("id").cast("string")).otherwise(F.col("country")).alias("solver_id"),
        F.col("_xw_name").isNotNull().alias("is_manual"),
        F.coalesce(F.col("_lg_simulate"), F.lit(False)).alias("is_simulate"),
        F.when(F.col("_qual"), F.col("hkjc_id").isNotNull() | (F.col("country") == HOME_COUNTRY))
        .otherwise(F.col("_has_league") & F.coalesce(league_rated, F.lit(False)))
        .alias("in_team_rating"),
        "league_name",
    )


def fold_names(teams: DataFrame) -> DataFrame:
    names = teams.select("cleanName").filter(F.col("cleanName").isNotNull()).distinct()
    return names.select("cleanName", fold_accents(F.col("cleanName")).alias("folded"))


def match_team_names(odds_teams: DataFrame, teams: DataFrame, team_crosswalk: DataFrame) -> DataFrame:
    """Candidate (odds team, stats team) links by English name.

    The OR condition (clean name or English name) is written as an equi-join
    on an exploded array of both folded keys, so it plans as a hash join
    rather than a nested loop.
    """
    stats = teams.select(
        F.col("id").alias("footystats_id"),
        "name",
        "cleanName",
        "english_name",
        "country",
        F.explode(F.array_distinct(F.array(fold_accents(F.col("cleanName")), fold_accents(F.col("english_name"))))).alias(
            "_key"
        ),
    ).filter(F.col("_key").isNotNull())
    odds = odds_teams.select(
        F.col("id").alias("hkjc_id"), "name_en", "name_ch", odds_name_key(F.col("name_en")).alias("_key")
    ).filter(~F.coalesce(F.col("name_ch").endswith("女足"), F.lit(False)))
    mapped_odds = team_crosswalk.select(F.col("hkjc_id")).filter(F.col("hkjc_id").isNotNull())
    mapped_stats = team_crosswalk.select(F.col("footystats_id")).filter(F.col("footystats_id").isNotNull())
    pairs = (
        odds.join(stats, "_key")
        .join(mapped_odds, "hkjc_id", "left_anti")
        .join(mapped_stats, "footystats_id", "left_anti")
    )
    return pairs.select(
        "footystats_id", "hkjc_id", "name_en", "name", "cleanName", "english_name", "name_ch", "country"
    ).distinct()


def new_team_mappings(candidates: DataFrame) -> DataFrame:
    """Crosswalk rows to add for name-matched pairs with neither side mapped yet."""
    return candidates.groupBy("footystats_id", "hkjc_id").agg(F.min("name_ch").alias("name_ch")).select(
        "footystats_id", "hkjc_id", F.lit(None).cast("long").alias("transfermarkt_id"), "name_ch"
    )


def unmapped_teams(newest_captures: DataFrame, team_crosswalk: DataFrame) -> DataFrame:
    """Odds teams without a full crosswalk entry, with the last kick-off per tournament."""
    def side(t: str) -> Column:
        return F.struct(
            F.col("kickOffTime").alias("kick_off_time"),
            F.col("tournament.name_ch").alias("tournament_name"),
            F.col(f"{t}.id").alias("id"),
            F.col(f"{t}.name_ch").alias("name_ch"),
            F.col(f"{t}.name_en").alias("name_en"),
        )

    sides = newest_captures.select(F.inline(F.array(side("homeTeam"), side("awayTeam"))))
    xw = team_crosswalk.select(F.col("hkjc_id").alias("id"), "footystats_id", "transfermarkt_id")
    excluded = F.lit(False)
    for pattern in ["%U2_", "%女足", "%奧足"]:
        excluded = excluded | F.coalesce(F.col("name_ch").like(pattern), F.lit(False))
    return (
        sides.join(xw, "id", "left")
        .filter(F.col("transfermarkt_id").isNull() & ~excluded)
        .groupBy("tournament_name", "id", "name_ch", "name_en", "footystats_id")
        .agg(F.max("kick_off_time").alias("kick_off_time"))
        .select("kick_off_time", "tournament_name", "id", "name_ch", "name_en", "footystats_id")
    )


def unmapped_tournaments(newest_captures: DataFrame, league_crosswalk: DataFrame) -> DataFrame:
    xw = league_crosswalk.select(F.col("hkjc_id").alias("_code"), "transfermarkt_id")
    t = newest_captures.select(
        "kickOffTime", F.col("tournament.code").alias("tournament_id"), F.col("tournament.name_ch").alias("tournament_name")
    )
    name = F.col("tournament_name")
    excluded_name = F.coalesce(name.startswith("女") | name.startswith("U"), F.lit(False))
    return (
        t.join(xw, t["tournament_id"] == xw["_code"], "left")
        .filter(F.col("transfermarkt_id").isNull())
        .filter(~F.coalesce(F.col("tournament_id").isin("CUP", "CLB", "INT"), F.lit(False)))
        .filter(~excluded_name)
        .groupBy("tournament_id", "tournament_name")
        .agg(F.max("kickOffTime").alias("kick_off_time"))
        .select("kick_off_time", "tournament_id", "tournament_name")
    )


def group_membership(tables: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct (competition, round, group, team) of each competition's latest season."""
    chosen = tables.join(latest.select(F.col("id").alias("_SEASON_ID")), "_SEASON_ID", "left_semi")
    rounds = chosen.select(F.col("_NAME").alias("competition"), F.explode("specific_tables").alias("r"))
    groups = rounds.select("competition", F.col("r.round").alias("round"), F.explode("r.groups").alias("g"))
    return (
        groups.select("competition", "round", F.col("g.name").alias("group"), F.explode("g.table.id").alias("team_id"))
        .filter(F.col("team_id").isNotNull())
        .distinct()
    )


def recent_seasons(competitions: DataFrame, as_of: int, years_back: int = 5) -> DataFrame:
    current_year = F.year(F.timestamp_seconds(F.lit(as_of)))
    seasons = competitions.select("name", "country", F.explode("season").alias("s"))
    end_year = F.regexp_extract(F.col("s.year"), r"(\d{4})$", 1)
    return seasons.filter((end_year != "") & (end_year.cast("int") >= current_year - years_back)).select(
        "name", "country", F.col("s.id").alias("season_id"), F.col("s.year").alias("year")
    )


def seasons_with_late_data(current: DataFrame, as_of: int, lookback_days: int = 3) -> DataFrame:
    recent = F.col("date_unix") > F.lit(as_of - lookback_days * 86400)
    overdue = (F.col("status") == "incomplete") & (F.col("date_unix") < F.lit(as_of))
    no_xg = (F.col("status") == "complete") & (F.col("total_xg") == 0)
    return current.filter(recent & (overdue | no_xg)).select("_COUNTRY", "_NAME", "_YEAR", "_SEASON_ID").distinct()


def team_lookup_by_odds_id(teams: DataFrame) -> DataFrame:
    """One master team per odds team id: the smallest stats id when several share it."""
    return newest_per_key(
        teams.filter(F.col("hkjc_id").isNotNull()), ["hkjc_id"], [F.col("footystats_id").asc()]
    )


"""Team search: resolve a name search term to one team id per league.

A team matches when the lower-cased term is a literal substring of its
lower-cased name; among matches the team listed last (highest ``team_ord``)
wins.  NULL names never match and the empty term matches every named team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.plans.inputs import Inputs


def search_teams(teams: DataFrame, term: str) -> DataFrame:
    """One row per league with the id of its last listed match, NULL when none matches."""
    needle = F.lower(F.lit(term))
    hit = F.lower(F.col("team_name")).contains(needle)
    return teams.groupBy("league_id").agg(
        F.lit(term).alias("term"),
        F.max_by(F.col("team_id"), F.when(hit, F.col("team_ord"))).alias("team_id"),
    )


def team_search(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    return search_teams(Inputs(spark, root).teams, term)


def search_teams_batch(teams: DataFrame, terms: DataFrame) -> DataFrame:
    """Resolve many (league_id, term) pairs in one job.

    Instead of testing every term against every team of its league (quadratic
    in a large league), each named team emits its distinct lower-cased
    substrings of the lengths its league's terms have, and terms find their
    teams through an equi-join on (league_id, substring).  The work grows with
    the teams' name lengths, not with the number of pairs in a league.
    """
    needs = terms.select("league_id", "term", F.lower(F.col("term")).alias("needle"))
    needs = needs.withColumn("k", F.length("needle"))
    lengths = needs.select("league_id", "k").distinct()
    named = teams.where(F.col("team_name").isNotNull()).select(
        "league_id", "team_id", "team_ord", F.lower(F.col("team_name")).alias("hay")
    )
    cand = named.join(lengths, "league_id").where(F.length("hay") >= F.col("k"))
    subs = cand.select(
        "league_id", "team_id", "team_ord",
        F.explode(F.sequence(F.lit(1), F.length("hay") - F.col("k") + 1)).alias("pos"), "hay", "k",
    ).select(
        "league_id", "team_id", "team_ord", F.substring("hay", F.col("pos"), F.col("k")).alias("needle")
    ).distinct()
    best = subs.groupBy("league_id", "needle").agg(F.max_by("team_id", "team_ord").alias("team_id"))
    return needs.join(best, ["league_id", "needle"], "left").select("league_id", "term", "team_id")


def last_word_terms(teams: DataFrame) -> DataFrame:
    """(league_id, term) from the upper-cased last word of every team name with a blank."""
    return (
        teams.where(F.col("team_name").contains(" "))
        .select("league_id", F.upper(F.substring_index("team_name", " ", -1)).alias("term"))
        .distinct()
    )


def team_search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the last word of every team name back to a team of its league."""
    teams = Inputs(spark, root).teams
    return search_teams_batch(teams, last_word_terms(teams))

"""Rotisserie standings: points for every team's place in each scorecard category of a week.

A category gives a team one point, one more for every team of its league with a worse
value, and half a point for every other team with an equal one.  So the points of N
teams always add up to N (N + 1) / 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rotolink.operators.linkage import spread
from rotolink.plans.duckdb_sql import WEEKLY_BATTING_SCORECARDS_SQL, WEEKLY_PITCHING_SCORECARDS_SQL
from rotolink.plans.scoring import weekly_batting_scorecards, weekly_pitching_scorecards

CATEGORIES = ["R", "HR", "RBI", "SB", "BAVG", "OBP", "SLG", "OPS", "K", "ERA", "WHIP", "HRA", "SV", "HLD", "SVHD", "WQS4"]
RATES = ["BAVG", "OBP", "SLG", "OPS", "ERA", "WHIP"]
LOWER_IS_BETTER = ["ERA", "WHIP", "HRA"]
LEAGUE_WEEK = ["league_id", "week_period"]
TEAM_WEEK = [*LEAGUE_WEEK, "team_id"]


def merit(category: str) -> Column:
    """A number that is higher for the better value.

    A count of good things is 0 where it is missing; any other missing value is worse than every value.  Rates are
    compared to nine decimals.
    """
    value = F.col(category).cast("double")
    if category not in RATES + LOWER_IS_BETTER:
        return F.coalesce(value, F.lit(0.0))
    value = F.round(value, 9) if category in RATES else value
    return F.coalesce(-value if category in LOWER_IS_BETTER else value, F.lit(float("-inf")))


def points(category: str, week: WindowSpec) -> Column:
    """One, plus the teams of the week with less merit, plus half of the others with the same."""
    ranked = week.orderBy(category)
    equal = F.count("*").over(ranked.rangeBetween(Window.currentRow, Window.currentRow))
    return F.rank().over(ranked) + (equal - 1) / 2


def standings(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Points per category, their sum and the place of every team in its league and week.

    Takes weekly scorecards; a team that is missing from one has no values there.  The cards are moved once, by league and
    week, and all categories are settled where they land.
    """
    cards = batting.join(pitching.withColumnRenamed("team_name", "_name"), TEAM_WEEK, "full").withColumn(
        "team_name", F.coalesce("team_name", "_name"))
    merits = spread(cards.select(*TEAM_WEEK, "team_name", *[merit(c).alias(c) for c in CATEGORIES]), *LEAGUE_WEEK)
    week = Window.partitionBy(*LEAGUE_WEEK)
    teams = merits.select(*TEAM_WEEK, "team_name", *[points(c, week).alias(f"{c}_points") for c in CATEGORIES]).withColumn(
        "total_points", sum((F.col(f"{c}_points") for c in CATEGORIES), F.lit(0.0)))
    return teams.select("league_id", "team_id", "team_name", "week_period", *[f"{c}_points" for c in CATEGORIES],
                        "total_points", F.rank().over(week.orderBy(F.desc("total_points"))).alias("place"))


def weekly_standings(spark: SparkSession, root: str) -> DataFrame:
    """The standings of every league and week."""
    return standings(weekly_batting_scorecards(spark, root), weekly_pitching_scorecards(spark, root))


def _standings_sql() -> str:
    def points(category: str) -> str:
        value = f"round({category}, 9)" if category in RATES else category
        if category in LOWER_IS_BETTER:
            value = f"coalesce(-{value}, '-inf'::DOUBLE)"
        else:
            value = f"coalesce({value}, {-1 if category in RATES else 0})"
        return (f"rank() OVER (PARTITION BY league_id, week_period ORDER BY {value}) + "
                f"(count(*) OVER (PARTITION BY league_id, week_period, {value}) - 1) / 2.0 AS {category}_points")

    names = [f"{c}_points" for c in CATEGORIES]
    return f"""
WITH batting AS ({WEEKLY_BATTING_SCORECARDS_SQL}), pitching AS ({WEEKLY_PITCHING_SCORECARDS_SQL}),
cards AS (SELECT league_id, team_id, week_period, coalesce(batting.team_name, pitching.team_name) AS team_name,
                 batting.* EXCLUDE (league_id, team_id, week_period, team_name),
                 pitching.* EXCLUDE (league_id, team_id, week_period, team_name)
          FROM batting FULL JOIN pitching USING (league_id, team_id, week_period)),
pointed AS (SELECT league_id, team_id, team_name, week_period, {', '.join(map(points, CATEGORIES))} FROM cards),
summed AS (SELECT *, {' + '.join(names)} AS total_points FROM pointed)
SELECT *, rank() OVER (PARTITION BY league_id, week_period ORDER BY total_points DESC) AS place FROM summed"""


WEEKLY_STANDINGS_SQL = _standings_sql()

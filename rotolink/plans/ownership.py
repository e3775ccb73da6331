"""Ownership trends: the share of leagues that roster and start each player, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.operators.calendar import day_to_week
from rotolink.operators.rosters import is_active
from rotolink.plans.inputs import Inputs

TEAM_WEEK = ["week_period", "league_id", "team_id"]


def weekly_rosters(inputs: Inputs) -> DataFrame:
    """(week_period, league_id, team_id, player_id, started) of each team's last roster in each week."""
    # Twice the day period, and one more if the player started.
    day = 2 * F.col("day_period").cast("long") + F.coalesce(is_active(), F.lit(False)).cast("int")
    slots = (inputs.roster_slots.select("league_id", "team_id", "day_period", "player_id", day.alias("day"))
             .join(inputs.teams.select("league_id", "team_id"), ["league_id", "team_id"], "left_semi")
             .join(day_to_week(inputs.calendar), "day_period"))
    # The slots of a team's week are moved once, and the days of a player come down to the last one before teams are compared.
    last = (slots.select(*TEAM_WEEK, "player_id", "day").repartition(*TEAM_WEEK)
            .groupBy(*TEAM_WEEK, "player_id").agg(F.max("day").alias("last")))
    last_day = F.shiftright("last", 1)
    latest = F.max(last_day).over(Window.partitionBy(*TEAM_WEEK))
    return last.withColumn("latest", latest).where(last_day == F.col("latest")).select(
        *TEAM_WEEK, "player_id", (F.col("last") % 2 != 0).alias("started"))


def player_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Per week and player, how many leagues roster and start them, and how the share moved since the week before.

    Players whom the last league dropped since the week before keep a row.
    """
    inputs = Inputs(spark, root)
    in_league = weekly_rosters(inputs).groupBy("week_period", "league_id", "player_id").agg(F.max("started").alias("started"))
    owned = in_league.groupBy("week_period", "player_id").agg(
        F.count("*").alias("rostered"), F.count_if("started").alias("started"))
    leagues = in_league.groupBy("week_period").agg(F.count_distinct("league_id").alias("leagues"))
    # One row for each week of the season.
    weeks = inputs.calendar.select("week_period").distinct().withColumn("before", F.lag("week_period").over(Window.orderBy("week_period")))
    weeks = weeks.join(leagues, "week_period").join(
        leagues.select(F.col("week_period").alias("before"), F.col("leagues").alias("leagues_before")), "before", "left")

    none = F.lit(0).cast("long")
    moved = owned.withColumnRenamed("week_period", "before").join(weeks.select("week_period", "before"), "before").select(
        "week_period", "player_id", none.alias("rostered"), none.alias("started"), F.col("rostered").alias("rostered_before"))
    both = owned.withColumn("rostered_before", none).unionByName(moved).groupBy("week_period", "player_id").agg(
        *[F.sum(c).alias(c) for c in ("rostered", "started", "rostered_before")])
    share = F.col("rostered") / F.col("leagues")
    return both.join(weeks, "week_period").select(
        "week_period", "player_id", "leagues", "rostered", "started", share.alias("rostered_share"),
        (share - F.col("rostered_before") / F.col("leagues_before")).alias("change"))


PLAYER_OWNERSHIP_SQL = """
WITH days AS (SELECT DISTINCT day_period, week_period FROM calendar),
slots AS (
  SELECT week_period, league_id, player_id, status, day_period,
         max(day_period) OVER (PARTITION BY league_id, team_id, week_period) AS latest
  FROM roster_slots SEMI JOIN teams USING (league_id, team_id) JOIN days USING (day_period)
),
rosters AS (SELECT * FROM slots WHERE day_period = latest),
leagues AS (SELECT week_period, count(DISTINCT league_id) AS leagues FROM rosters GROUP BY week_period),
weeks AS (SELECT week_period, lag(week_period) OVER (ORDER BY week_period) AS before FROM (SELECT DISTINCT week_period FROM calendar)),
shown AS (
  SELECT week_period, player_id FROM rosters
  UNION SELECT w.week_period, r.player_id FROM rosters r JOIN weeks w ON w.before = r.week_period
),
counted AS (
  SELECT week_period, player_id, count(DISTINCT league_id) AS rostered,
         count(DISTINCT league_id) FILTER (status = 'ACTIVE') AS started
  FROM rosters GROUP BY week_period, player_id
)
SELECT s.week_period, s.player_id, l.leagues, coalesce(c.rostered, 0) AS rostered, coalesce(c.started, 0) AS started,
       coalesce(c.rostered, 0) / l.leagues AS rostered_share,
       coalesce(c.rostered, 0) / l.leagues - coalesce(b.rostered, 0) / lb.leagues AS change
FROM shown s JOIN leagues l USING (week_period) JOIN weeks w USING (week_period)
LEFT JOIN counted c ON c.week_period = s.week_period AND c.player_id = s.player_id
LEFT JOIN counted b ON b.week_period = w.before AND b.player_id = s.player_id
LEFT JOIN leagues lb ON lb.week_period = w.before"""

"""Ownership history: when players joined and left teams, from the daily roster snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.operators.linkage import spread
from rotolink.operators.rosters import is_active
from rotolink.plans.inputs import Inputs

TEAM = ["league_id", "team_id"]

ROSTER_STINTS_SQL = """
WITH held AS (SELECT league_id, team_id, day_period, player_id, max((status = 'ACTIVE')::INT) AS active
              FROM roster_slots SEMI JOIN teams USING (league_id, team_id) GROUP BY ALL),
snapshots AS (SELECT league_id, team_id, day_period, lag(day_period) OVER team AS previous,
                     max(day_period) OVER (PARTITION BY league_id, team_id) AS latest
              FROM (SELECT DISTINCT league_id, team_id, day_period FROM held)
              WINDOW team AS (PARTITION BY league_id, team_id ORDER BY day_period)),
marked AS (SELECT held.*, latest, before.player_id IS NULL AS joins
           FROM held JOIN snapshots USING (league_id, team_id, day_period)
           LEFT JOIN held AS before ON before.league_id = held.league_id AND before.team_id = held.team_id
                AND before.player_id = held.player_id AND before.day_period = snapshots.previous),
numbered AS (SELECT *, sum(joins::INT) OVER (PARTITION BY league_id, team_id, player_id ORDER BY day_period) AS stint FROM marked)
SELECT league_id, team_id, player_id, min(day_period) AS first_day_period, max(day_period) AS last_day_period,
       count(*) AS days, sum(active) AS active_days, (max(day_period) = max(latest))::INT AS ongoing
FROM numbered GROUP BY league_id, team_id, player_id, stint"""


def _day() -> Column:
    # A snapshot without a day comes before all others.
    return F.coalesce("day_period", F.lit(-2**31))


def snapshot_days(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """The sorted days of each listed team's snapshots, and the latest of them."""
    days = slots.select(*TEAM, "day_period").distinct().join(teams.select(*TEAM).distinct(), TEAM, "left_semi")
    return days.groupBy(*TEAM).agg(F.array_sort(F.collect_list(_day())).alias("snapshots"), F.max("day_period").alias("latest"))


def stints(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per unbroken run of a team's snapshots that hold a player.

    A day without a snapshot of the team neither ends a run nor counts in it.  Within a run, the number of the snapshot
    and the player's own count of snapshots grow together, so their difference names the run.  Slots are moved once, by
    team, next to the team's list of snapshots, and sorted once, by player and day, for all that follows.
    """
    known = snapshot_days(slots, teams).hint("shuffle_hash")
    held = spread(slots.select(*TEAM, "day_period", "player_id", is_active().cast("int").alias("active")), *TEAM).join(
        known, TEAM).withColumn("snapshot", F.array_position("snapshots", _day())).drop("snapshots")
    player = Window.partitionBy(*TEAM, "player_id")
    # Of a day's slots with the player, the first is an active one if there is any.
    copy = F.lag("snapshot").over(player.orderBy("snapshot", F.desc("active"))).eqNullSafe(F.col("snapshot"))
    nth = F.row_number().over(player.orderBy("snapshot"))
    return (held.withColumn("copy", copy).where("NOT copy").withColumn("run", F.col("snapshot") - nth)
            .groupBy(*TEAM, "player_id", "run").agg(
                F.min("day_period").alias("first_day_period"), F.max("day_period").alias("last_day_period"),
                F.count("*").alias("days"), F.sum("active").alias("active_days"),
                (F.max("day_period") == F.max("latest")).cast("int").alias("ongoing"))
            .drop("run"))


def roster_stints(spark: SparkSession, root: str) -> DataFrame:
    """When each player joined and left each team, and on how many days they were active."""
    inputs = Inputs(spark, root)
    return stints(inputs.roster_slots, inputs.teams)

"""Waiver-wire report: the best batters of a week whom no team of a league has on its roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.operators.linkage import lines_by_player
from rotolink.plans.duckdb_sql import LINKED_BATTING_CTES, fold_sql
from rotolink.plans.inputs import Inputs
from rotolink.plans.linked import batting_copies, scope_for

CATEGORIES = ["R", "HR", "RBI", "SB"]


def week_batters(inputs: Inputs, week: int) -> DataFrame:
    """(player_id, roster_name, R, HR, RBI, SB) summed over the lines of a week that link to each player."""
    lines = lines_by_player(batting_copies(inputs, scope_for(inputs, "week", week)), inputs.players)
    sums = lines.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in CATEGORIES])
    return sums.join(inputs.players.select("player_id", "roster_name"), "player_id")


def rostered_players(inputs: Inputs, week: int) -> DataFrame:
    """Distinct (league_id, player_id) on the last roster of each team up to the end of a week."""
    last_day = max(scope_for(inputs, "week", week).day_periods)
    latest = Window.partitionBy("league_id", "team_id")
    return (inputs.roster_slots.where(F.col("day_period") <= last_day).select("league_id", "team_id", "day_period", "player_id")
            .join(inputs.teams.select("league_id", "team_id").distinct(), ["league_id", "team_id"], "left_semi")
            .withColumn("latest", F.max("day_period").over(latest)).where("day_period = latest")
            .select("league_id", "player_id").distinct())


def available_batters(spark: SparkSession, root: str, week: int, category: str = "RBI", k: int = 25) -> DataFrame:
    """Per league, the first ``k`` players by ``category`` among those on none of its rosters.

    A league can take no more players off the list than it has on rosters.  So the best k and as many more as it
    rosters are enough, and no league is joined to all players.
    """
    inputs = Inputs(spark, root)
    batters = week_batters(inputs, week).where(F.col(category) > 0)
    # One row for each player who batted in the week, however many leagues there are.
    ranked = batters.withColumn("overall", F.row_number().over(Window.orderBy(F.desc(category), "player_id")))
    taken = rostered_players(inputs, week).join(ranked.select("player_id", "overall"), "player_id").select("league_id", "overall")
    sizes = taken.groupBy("league_id").agg(F.count("*").alias("n"))
    leagues = inputs.teams.select("league_id").distinct().join(sizes, "league_id", "left").fillna(0, ["n"])
    free = (leagues.select("league_id", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("overall"))
            .join(taken, ["league_id", "overall"], "left_anti").join(ranked, "overall"))
    place = F.row_number().over(Window.partitionBy("league_id").orderBy("overall"))
    return free.select("league_id", place.alias("place"), "player_id", "roster_name", *CATEGORIES).where(F.col("place") <= k)


AVAILABLE_BATTERS_WEEK3_SQL = LINKED_BATTING_CTES + f""",
batters AS (
  SELECT p.player_id, p.roster_name, sum(c.R) AS R, sum(c.HR) AS HR, sum(c.RBI) AS RBI, sum(c.SB) AS SB
  FROM batting_lines_copies c JOIN players p
    ON (c.unmapped = 0 AND p.player_id = c.mapped_id)
    OR (c.unmapped = 1 AND lower({fold_sql('p.roster_name')}) = lower({fold_sql('c.match_name')}))
  WHERE c.week_period = 3 GROUP BY p.player_id, p.roster_name
),
rosters AS (
  SELECT league_id, team_id, player_id, day_period, max(day_period) OVER (PARTITION BY league_id, team_id) AS latest
  FROM roster_slots SEMI JOIN teams USING (league_id, team_id)
  WHERE day_period <= (SELECT max(day_period) FROM calendar WHERE week_period = 3)
)
SELECT league_id, row_number() OVER (PARTITION BY league_id ORDER BY RBI DESC, player_id) AS place, player_id, roster_name, R, HR, RBI, SB
FROM (SELECT DISTINCT league_id FROM teams) l, batters b
WHERE RBI > 0 AND NOT EXISTS (
  SELECT 1 FROM rosters r WHERE r.league_id = l.league_id AND r.player_id = b.player_id AND r.day_period = r.latest)
QUALIFY place <= 25"""

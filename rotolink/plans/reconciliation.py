"""Where the daily stat feeds and the pitch-level feed disagree about a player's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.plans.inputs import Inputs

# Events of the pitch feed that count towards each column of the daily lines.
EVENTS = {
    "H": ["single", "double", "triple", "home_run"],
    "BB": ["walk", "intent_walk"],
    "HR": ["home_run"],
}
PLAYER_DATE = ["role", "mlb_id", "game_date"]


def line_days(inputs: Inputs) -> DataFrame:
    """Number of lines and their summed hits, walks and homers, per role, player and date."""
    lines = [df.where("mlb_id IS NOT NULL").select(F.lit(role).alias("role"), "mlb_id", F.col("stat_date").alias("game_date"), *EVENTS)
             for role, df in (("batter", inputs.batting_lines), ("pitcher", inputs.pitching_lines))]
    return lines[0].unionByName(lines[1]).groupBy(*PLAYER_DATE).agg(
        F.count("*").alias("line_rows"), *[F.sum(c).alias(f"line_{c}") for c in EVENTS])


def event_days(inputs: Inputs) -> DataFrame:
    """Hits, walks and homers among the pitches, per role, player and date; pitches landed twice count once."""
    pitches = inputs.pitches()
    counted = sorted({event for events in EVENTS.values() for event in events})
    # Only pitches with a counted event must be told apart; of the others it matters that there is one.
    decisive = pitches.where(F.col("events").isin(counted)).distinct().select("batter", "pitcher", "game_date", "events")
    others = pitches.select("batter", "pitcher", "game_date").distinct().withColumn("events", F.lit(None).cast("string"))
    people = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("mlb_id")) for role in ("batter", "pitcher")])
    return (decisive.unionByName(others).select(F.inline(people), "game_date", "events").groupBy(*PLAYER_DATE)
            .agg(*[F.count_if(F.col("events").isin(events)).alias(f"event_{c}") for c, events in EVENTS.items()]))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Players and dates that only one feed has, or where hits, walks or homers differ."""
    inputs = Inputs(spark, root)
    both = line_days(inputs).join(event_days(inputs), PLAYER_DATE, "full").fillna(0, ["line_rows"])
    same = F.lit(True)
    for c in EVENTS:
        same = same & F.col(f"line_{c}").eqNullSafe(F.col(f"event_{c}"))
    one_sided = (F.col("line_rows") == 0) | F.col("event_H").isNull()
    return both.where(one_sided | ~same).select(
        *PLAYER_DATE, "line_rows", *[f"line_{c}" for c in EVENTS], *[f"event_{c}" for c in EVENTS])


FEED_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT role, mlb_id, stat_date AS game_date, count(*) AS line_rows, sum(H) AS line_H, sum(BB) AS line_BB, sum(HR) AS line_HR
  FROM (SELECT 'batter' AS role, mlb_id, stat_date, H, BB, HR FROM batting_lines
        UNION ALL SELECT 'pitcher', mlb_id, stat_date, H, BB, HR FROM pitching_lines)
  WHERE mlb_id IS NOT NULL GROUP BY ALL
),
thrown AS (SELECT DISTINCT * FROM pitches),
events AS (
  SELECT role, mlb_id, game_date, count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS event_H,
         count(*) FILTER (events IN ('walk', 'intent_walk')) AS event_BB, count(*) FILTER (events = 'home_run') AS event_HR
  FROM (SELECT 'batter' AS role, batter AS mlb_id, game_date, events FROM thrown
        UNION ALL SELECT 'pitcher', pitcher, game_date, events FROM thrown)
  GROUP BY ALL
)
SELECT role, mlb_id, game_date, coalesce(line_rows, 0) AS line_rows, line_H, line_BB, line_HR, event_H, event_BB, event_HR
FROM lines FULL JOIN events USING (role, mlb_id, game_date)
WHERE line_rows IS NULL OR event_H IS NULL OR line_H IS DISTINCT FROM event_H OR line_BB IS DISTINCT FROM event_BB
   OR line_HR IS DISTINCT FROM event_HR"""

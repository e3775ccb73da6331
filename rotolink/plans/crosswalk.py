"""Proposals for the id crosswalk: directory players named like feed players it does not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.functions.folding import fold_key
from rotolink.functions.names import clean_name_token
from rotolink.operators.lines import crosswalk_ids
from rotolink.plans.duckdb_sql import clean_sql, fold_sql, unwrap_sql
from rotolink.plans.inputs import Inputs


def full_name_key(name: Column) -> Column:
    """Key of a ``First Last`` name that ignores case, accents and superfluous blanks."""
    return F.trim(F.regexp_replace(fold_key(name), " +", " "))


def crosswalk_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed id without a mapping to a directory player, the players of the same full name.

    An id without such a player keeps one row.  ``taken`` tells that another feed id is already mapped to the player.
    """
    inputs = Inputs(spark, root)
    live = (crosswalk_ids(inputs.crosswalk).where("mlb_id IS NOT NULL").withColumnRenamed("mapped_id", "player_id")
            .join(inputs.players.select("player_id"), "player_id", "left_semi"))
    feeds = inputs.batting_lines.select("mlb_id", "stat_name").unionByName(inputs.pitching_lines.select("mlb_id", "stat_name"))
    # From here on there is one row for each name of an id, not for each line.
    names = (feeds.where("mlb_id IS NOT NULL").groupBy("mlb_id", "stat_name").agg(F.count("*").alias("n"))
             .join(live.select("mlb_id"), "mlb_id", "left_anti")
             .withColumn("name", full_name_key(clean_name_token(F.col("stat_name")))))
    roster_name, comma = F.col("roster_name"), F.instr("roster_name", ",")
    full_name = F.when(comma > 0, F.concat(F.substr(roster_name, comma + 1), F.lit(" "), F.substring_index(roster_name, ",", 1)))
    players = inputs.players.select("player_id", full_name_key(full_name).alias("name"))
    taken = live.select("player_id", F.lit(1).alias("taken")).distinct()
    found = names.select("mlb_id", "name").join(players, "name").select("mlb_id", "player_id").distinct().join(taken, "player_id", "left")
    found = found.fillna(0, ["taken"])
    ids = (names.groupBy("mlb_id").agg(F.sum("n").alias("lines"))
           .join(found.groupBy("mlb_id").agg(F.count("*").alias("candidates")), "mlb_id", "left").fillna(0, ["candidates"]))
    return ids.join(found, "mlb_id", "left").select("mlb_id", "player_id", "lines", "candidates", "taken")


def _full_name_sql(expr: str) -> str:
    return f"trim(regexp_replace(lower({fold_sql(expr)}), ' +', ' ', 'g'), ' ')"


CROSSWALK_CANDIDATES_SQL = f"""
WITH live AS (
  SELECT mlb_id, player_id FROM crosswalk JOIN players ON player_id = {unwrap_sql('wrapped_id')} WHERE mlb_id IS NOT NULL
),
feed AS (
  SELECT mlb_id, {_full_name_sql(clean_sql('stat_name'))} AS name
  FROM (SELECT mlb_id, stat_name FROM batting_lines UNION ALL SELECT mlb_id, stat_name FROM pitching_lines)
  WHERE mlb_id IS NOT NULL AND mlb_id NOT IN (SELECT mlb_id FROM live)
),
directory AS (
  SELECT player_id, {_full_name_sql("regexp_replace(roster_name, '^([^,]*),(.*)$', '\\2 \\1', 's')")} AS name
  FROM players WHERE contains(roster_name, ',')
),
found AS (SELECT DISTINCT mlb_id, player_id FROM feed JOIN directory USING (name))
SELECT i.mlb_id, f.player_id, i.lines, count(f.player_id) OVER (PARTITION BY i.mlb_id) AS candidates,
       CASE WHEN f.player_id IS NOT NULL THEN CAST(f.player_id IN (SELECT player_id FROM live) AS INT) END AS taken
FROM (SELECT mlb_id, count(*) AS lines FROM feed GROUP BY mlb_id) i LEFT JOIN found f ON i.mlb_id = f.mlb_id"""

"""Record linkage of roster slots to daily stat lines.

A mapped line copy (``unmapped = 0``) links to the slot whose player id equals
its ``mapped_id``; an unmapped copy links by name, comparing the directory
``roster_name`` with the line's ``match_name`` ignoring case and accents.  A
slot matching nothing keeps one row with NULL line columns.

A roster name depends on the player alone, so each line copy is first given the
player it links to: the mapped one, or the directory's players of that name.
Slots are then read once and meet, per player, the season of what is known of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolink.functions.names import name_link_key

PLAYER_DAY = ["day_period", "player_id"]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Slots compress so well that tasks merged by the bytes they read would hold too many of them in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def lines_by_player(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Each line copy with the ``player_id`` it links to: the mapped one, else every namesake in the directory."""
    mapped = lines.where("unmapped = 0").withColumn("player_id", F.col("mapped_id"))
    names = players.select("player_id", name_link_key(F.col("roster_name")).alias("_name"))
    unmapped = lines.where("unmapped = 1").withColumn("_name", name_link_key(F.col("match_name")))
    return mapped.unionByName(unmapped.join(names, "_name").drop("_name"))


def with_player_days(slots: DataFrame, facts: DataFrame, players: DataFrame) -> DataFrame:
    """Slots with ``roster_name`` and ``found``: the array of ``facts`` about their player and day, NULL if there are none.

    A player's season of facts is gathered into one row, next to the directory entry, so a single move of the slots by
    player brings both.  The seasons are the small side, which is hashed, so slots need no sorting.
    """
    fields = [c for c in facts.columns if c not in PLAYER_DAY]
    days = facts.dropna(subset=PLAYER_DAY).groupBy(*PLAYER_DAY).agg(F.collect_list(F.struct(*fields)).alias("found"))
    seasons = days.groupBy("player_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day_period", "found"))).alias("season"))
    known = players.select("player_id", "roster_name").join(seasons, "player_id", "full").hint("shuffle_hash")
    return slots.join(known, "player_id", "left").select(
        *slots.columns, "roster_name", F.try_element_at("season", "day_period").alias("found"))


def link_slots(slots: DataFrame, lines: DataFrame, players: DataFrame) -> DataFrame:
    """One row per (slot, matching line copy); a slot without a match gives one row."""
    found = with_player_days(slots, lines_by_player(lines, players), players)
    return found.withColumn("line", F.explode_outer("found")).select(*slots.columns, "roster_name", "line.*")

"""Holds from pitch-level events.

An outing is summarised per pitcher and date (two games on one date merge):
the smallest pre-pitch scores and the largest post-pitch scores.  The hold
rule then asks for a lead of one to three runs on entry that is still a lead
at the end.  Partial aggregation reduces pitches to outings before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lead on entry that still earns a hold.
MAX_HOLD_LEAD = 3


def appearance_scores(pitches: DataFrame) -> DataFrame:
    """Entry and exit scores of each pitcher per game date; NULL scores are skipped."""
    return pitches.groupBy("pitcher", "game_date").agg(
        F.min("fld_score").alias("pre_fld_score"),
        F.min("bat_score").alias("pre_bat_score"),
        F.max("post_fld_score").alias("post_fld_score"),
        F.max("post_bat_score").alias("post_bat_score"),
    )


def hold_rule(scores: DataFrame) -> DataFrame:
    """Outings that earn a hold, as (mlb_id, game_date, HLD = 1)."""
    lead_ok = (
        (F.col("pre_bat_score") < F.col("pre_fld_score"))
        & ((F.col("pre_fld_score") - F.col("pre_bat_score")) <= MAX_HOLD_LEAD)
        & (F.col("post_bat_score") < F.col("post_fld_score"))
    )
    return scores.where(lead_ok).select(
        F.col("pitcher").alias("mlb_id"), "game_date", F.lit(1).alias("HLD")
    )


def holds(pitches: DataFrame) -> DataFrame:
    return hold_rule(appearance_scores(pitches))


def attach_holds(lines: DataFrame, hold_table: DataFrame) -> DataFrame:
    """Add ``HLD`` (1 or NULL) to lines; the candidate flag stays in the join condition.

    ``hold_table`` is unique per (mlb_id, game_date), so the row count never changes.
    """
    h = hold_table.select(
        F.col("mlb_id").alias("_h_mlb_id"), F.col("game_date").alias("_h_date"), "HLD"
    )
    cond = (
        (lines["mlb_id"] == h["_h_mlb_id"])
        & (lines["game_date"] == h["_h_date"])
        & (lines["hold_candidate"] == 1)
    )
    return lines.join(h, cond, "left").drop("_h_mlb_id", "_h_date")

"""Daily stat lines: scoring periods, derived pitching columns, crosswalk mapping.

Stat lines are shared by every league, so all per-line work (name cleaning,
crosswalk lookup, innings, holds) happens once here, before any roster join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolink.functions import pitching as pf
from rotolink.functions.ids import unwrap_id
from rotolink.functions.names import stat_name_parts
from rotolink.schemas import BATTING_COUNTS

BATTING_LINE_COLUMNS = ["stat_date", "stat_name", "mlb_id", *BATTING_COUNTS]
PITCHING_LINE_COLUMNS = [
    "stat_date", "stat_name", "date_text", "mlb_id", "GS", "W", "SV", "IP", "H", "ER", "BB",
    "SO", "HR",
]


def attach_periods(lines: DataFrame, cal: DataFrame) -> DataFrame:
    """Lines dated on a calendar date, with that date's day period and week."""
    dims = cal.select(F.col("cal_date").alias("stat_date"), "day_period", "week_period")
    return lines.join(dims, "stat_date", "inner")


def undated_lines(lines: DataFrame, cal: DataFrame) -> DataFrame:
    """Lines whose date is not in the calendar (quarantined)."""
    dims = cal.select(F.col("cal_date").alias("stat_date"))
    return lines.join(dims, "stat_date", "left_anti")


def with_pitching_derivations(lines: DataFrame) -> DataFrame:
    """Add ``innings``, ``QS``, ``hold_candidate`` and ``game_date`` to pitching lines."""
    return lines.select(
        "*",
        pf.innings(F.col("IP")).alias("innings"),
        pf.quality_start(F.col("IP"), F.col("ER")).alias("QS"),
        pf.hold_candidate(F.col("GS"), F.col("W"), F.col("SV"), F.col("IP")).alias("hold_candidate"),
        pf.game_date(F.col("date_text")).alias("game_date"),
    )


def with_name_parts(lines: DataFrame) -> DataFrame:
    parts = stat_name_parts(F.col("stat_name"))
    return lines.select("*", *(c.alias(n) for n, c in parts.items()))


def crosswalk_ids(crosswalk: DataFrame) -> DataFrame:
    """Every crosswalk row as (mapped_id, mlb_id), repeats included."""
    return crosswalk.select(unwrap_id(F.col("wrapped_id")).alias("mapped_id"), "mlb_id")


def map_lines(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One copy of each line per crosswalk row with its ``mlb_id``.

    A copy carries ``mapped_id`` and ``unmapped = 0``; a line without any
    crosswalk row keeps one copy with ``mapped_id`` NULL and ``unmapped = 1``.
    Repeated crosswalk rows multiply lines, as linkage expects.
    """
    ids = crosswalk_ids(crosswalk).where(F.col("mlb_id").isNotNull()).select(
        F.col("mlb_id").alias("_xw_mlb_id"), "mapped_id", F.lit(0).alias("_mapped")
    )
    joined = lines.join(ids, lines["mlb_id"] == ids["_xw_mlb_id"], "left")
    return joined.select(
        *(c for c in lines.columns),
        F.col("mapped_id"),
        F.coalesce(F.col("_mapped"), F.lit(1)).alias("unmapped"),
    )


def mapped_batting_lines(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Batting lines with name parts and crosswalk mapping, before linkage."""
    named = with_name_parts(lines.select(*BATTING_LINE_COLUMNS))
    return map_lines(named, crosswalk).select(
        *BATTING_LINE_COLUMNS, "first_name", "last_name", "match_name", "mapped_id", "unmapped"
    )

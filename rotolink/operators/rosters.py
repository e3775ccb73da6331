"""Roster slots: collapsing repeated fetches, team labelling and directory enrichment.

Slots grow with the number of leagues and are the largest table.  They are moved by
team, where repeated fetches collapse and the team's name is joined in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolink.functions.names import roster_name_parts
from rotolink.operators.linkage import spread
from rotolink.schemas import SLOT_KEY

TEAM = ["league_id", "team_id"]
# What one fetch delivers.
SNAPSHOT = ["league_id", "day_period", "team_id"]
ACTIVE = "ACTIVE"
PITCHER = "P"

ENRICHED_COLUMNS = [
    "league_id", "day_period", "team_id", "slot_no", "team_name", "player_id", "position",
    "roster_name", "status", "first_name", "last_name", "rotowire_id", "stats_inc_id",
    "sport_radar_id",
]


def listed_slots(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct slots of teams listed in ``teams``, labelled with ``team_name``.

    Repeated fetches deliver identical rows, which appear once.  Names are added last, so they are not moved, and the
    teams are the hashed side however many there are, so the slots stay where they are.
    """
    labels = teams.select(*TEAM, "team_name").distinct().hint("shuffle_hash")
    return spread(slots, *TEAM).distinct().join(labels, TEAM, "inner")


def unlisted_slots(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct slots whose team is not in ``teams`` (set aside, never linked)."""
    return slots.join(teams.select("league_id", "team_id"), ["league_id", "team_id"], "left_anti").distinct()


def player_directory(players: DataFrame) -> DataFrame:
    """The directory with the name parts of each ``Last, First`` roster name."""
    parts = roster_name_parts(F.col("roster_name"))
    return players.select(
        "player_id",
        "roster_name",
        parts["first_name"].alias("first_name"),
        parts["last_name"].alias("last_name"),
        "rotowire_id",
        "stats_inc_id",
        "sport_radar_id",
    )


def enrich_slots(slots: DataFrame, players: DataFrame) -> DataFrame:
    """Attach directory entries; slots of unknown players keep their row with NULLs."""
    return slots.join(player_directory(players), "player_id", "left")


def enriched_rosters(slots: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Every slot of every listed team and day period with team name and directory entry."""
    return enrich_slots(listed_slots(slots, teams), players).select(*ENRICHED_COLUMNS)


def is_active(status_col: str = "status"):
    return F.col(status_col) == F.lit(ACTIVE)


def is_pitcher_slot(position_col: str = "position"):
    """Exactly ``P``; ``SP``, ``RP`` and a NULL position bat."""
    return F.col(position_col).eqNullSafe(F.lit(PITCHER))


def has_role(role: str):
    return is_pitcher_slot() if role == "pitcher" else ~is_pitcher_slot()


def role_column(position_col: str = "position"):
    return F.when(is_pitcher_slot(position_col), F.lit("pitcher")).otherwise(F.lit("batter"))


def active_slots(slots: DataFrame, teams: DataFrame) -> DataFrame:
    """Active slots of listed teams, one row per slot, with their role.

    Slots with the same key are copies, so what they do not need is dropped before they are moved.
    """
    listed = listed_slots(slots.where(is_active()).select(*SLOT_KEY, "player_id", "position"), teams)
    return listed.select(*SLOT_KEY, "team_name", "player_id", "position", role_column().alias("role"))

"""Linked batting and pitching rows, and the line tables that feed them.

Restrictions (a scoring period, chosen leagues, chosen league/day-period
pairs) are applied to slots and lines before linkage, as literal filters that
reach the Parquet scans or as semi-joins against small key tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolink.operators import holds as hold_ops
from rotolink.operators import lines as line_ops
from rotolink.operators import rosters as roster_ops
from rotolink.operators.calendar import Period, resolve_period
from rotolink.operators.linkage import lines_by_player, link_slots
from rotolink.operators.scorecards import team_day_totals
from rotolink.plans.inputs import Inputs
from rotolink.schemas import BATTING_COUNTS, SLOT_KEY

ROLES = {"batting": "batter", "pitching": "pitcher"}

SLOT_COLUMNS = [*SLOT_KEY, "team_name", "player_id", "position", "roster_name"]

LINKED_BATTING_COLUMNS = [
    *SLOT_COLUMNS, "stat_date", "stat_name", "mlb_id", *BATTING_COUNTS,
    "first_name", "last_name", "match_name", "mapped_id", "unmapped",
]

LINKED_PITCHING_COLUMNS = [
    *SLOT_COLUMNS, "stat_date", "stat_name", "date_text", "mlb_id", "GS", "W", "SV", "IP", "H",
    "ER", "BB", "SO", "HR", "first_name", "last_name", "innings", "QS", "match_name",
    "mapped_id", "unmapped", "hold_candidate", "game_date", "HLD",
]


@dataclass(frozen=True)
class Scope:
    """Which slots and lines a job covers; everything when all fields are None.

    ``day_periods`` restricts slots and lines; ``start``/``end`` bound the line
    dates for scan pruning; ``pairs`` is a DataFrame of (league_id, day_period).
    """

    day_periods: tuple[int, ...] | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    leagues: tuple[str, ...] | None = None
    pairs: DataFrame | None = None

    @property
    def is_partial(self) -> bool:
        return self.day_periods is not None or self.pairs is not None


def scope_for(inputs: Inputs, period_type: str = "week", period: int | None = None,
              leagues=None, pairs: DataFrame | None = None) -> Scope:
    """Scope of one validated day or week, optionally for chosen leagues only."""
    p: Period = resolve_period(inputs.calendar, period_type, period)
    return Scope(p.day_periods, p.start, p.end, tuple(leagues) if leagues is not None else None, pairs)


def weeks_scope(inputs: Inputs, weeks) -> Scope:
    """Scope of the day periods of the given weeks (unknown weeks simply cover nothing)."""
    rows = (
        inputs.calendar.where(F.col("week_period").isin(list(weeks)))
        .agg(F.collect_set("day_period").alias("days"), F.min("cal_date").alias("lo"),
             F.max("cal_date").alias("hi"))
        .first()
    )
    return Scope(tuple(sorted(rows["days"])), rows["lo"], rows["hi"])


def scoped_slots(inputs: Inputs, scope: Scope) -> DataFrame:
    slots = inputs.roster_slots
    if scope.day_periods is not None:
        slots = slots.where(F.col("day_period").isin(list(scope.day_periods)))
    if scope.leagues is not None:
        slots = slots.where(F.col("league_id").isin(list(scope.leagues)))
    if scope.pairs is not None:
        slots = slots.join(scope.pairs.select("league_id", "day_period").distinct(),
                           ["league_id", "day_period"], "left_semi")
    return slots


def scoped_lines(lines: DataFrame, inputs: Inputs, scope: Scope) -> DataFrame:
    """Lines with their day period and week, restricted to the scope's day periods."""
    if scope.start is not None:
        lines = lines.where(F.col("stat_date") >= F.lit(scope.start))
    if scope.end is not None:
        lines = lines.where(F.col("stat_date") <= F.lit(scope.end))
    dated = line_ops.attach_periods(lines, inputs.calendar)
    if scope.day_periods is not None:
        dated = dated.where(F.col("day_period").isin(list(scope.day_periods)))
    if scope.pairs is not None:
        days = scope.pairs.select("day_period").distinct()
        dated = dated.join(days, "day_period", "left_semi")
    return dated


def active_role_slots(inputs: Inputs, scope: Scope, role: str) -> DataFrame:
    """Active slots of one role as they were landed."""
    return scoped_slots(inputs, scope).where(roster_ops.is_active() & roster_ops.has_role(role))


def team_days(inputs: Inputs, scope: Scope, kind: str) -> DataFrame:
    """Summed line columns of every team and day, for ``kind`` 'batting' or 'pitching'."""
    lines = batting_copies(inputs, scope) if kind == "batting" else pitching_copies(inputs, scope)
    return team_day_totals(active_role_slots(inputs, scope, ROLES[kind]), lines, inputs.players, kind)


def batting_copies(inputs: Inputs, scope: Scope) -> DataFrame:
    """Mapped, name-cleaned batting line copies keyed by day period."""
    dated = scoped_lines(inputs.batting_lines, inputs, scope)
    named = line_ops.with_name_parts(dated.select("day_period", *line_ops.BATTING_LINE_COLUMNS))
    return line_ops.map_lines(named, inputs.crosswalk)


def pitching_lines_with_holds(inputs: Inputs, scope: Scope) -> DataFrame:
    """Pitching lines with derivations and ``HLD`` from the pitches of their game dates."""
    dated = scoped_lines(inputs.pitching_lines, inputs, scope)
    derived = line_ops.with_pitching_derivations(dated.select("day_period", *line_ops.PITCHING_LINE_COLUMNS))
    if not scope.is_partial:
        pitches = inputs.pitches()
    else:
        lo, hi = candidate_date_bounds(derived)
        if lo is None:
            return derived.withColumn("HLD", F.lit(None).cast("int"))
        pitches = inputs.pitches(lo, hi)
    return hold_ops.attach_holds(derived, hold_ops.holds(pitches))


def candidate_date_bounds(derived_lines: DataFrame):
    """First and last game date of the hold candidates among the scoped lines.

    Only pitches in this range can decide a hold, so the range is pushed into
    the pitch scan as literal bounds.
    """
    row = (
        derived_lines.where((F.col("hold_candidate") == 1) & F.col("mlb_id").isNotNull())
        .agg(F.min("game_date").alias("lo"), F.max("game_date").alias("hi"))
        .first()
    )
    return row["lo"], row["hi"]


def pitching_copies(inputs: Inputs, scope: Scope) -> DataFrame:
    named = line_ops.with_name_parts(pitching_lines_with_holds(inputs, scope))
    return line_ops.map_lines(named, inputs.crosswalk)


def role_slots_to_link(inputs: Inputs, scope: Scope, role: str) -> DataFrame:
    """Active slots of one role with team name, without directory columns."""
    act = roster_ops.active_slots(scoped_slots(inputs, scope), inputs.teams)
    return act.where(F.col("role") == F.lit(role)).drop("role")


def linked_batting_rows(inputs: Inputs, scope: Scope = Scope()) -> DataFrame:
    linked = link_slots(role_slots_to_link(inputs, scope, "batter"), batting_copies(inputs, scope), inputs.players)
    return linked.select(*LINKED_BATTING_COLUMNS)


def linked_pitching_rows(inputs: Inputs, scope: Scope = Scope()) -> DataFrame:
    linked = link_slots(role_slots_to_link(inputs, scope, "pitcher"), pitching_copies(inputs, scope), inputs.players)
    linked = linked.withColumn("hold_candidate", F.coalesce(F.col("hold_candidate"), F.lit(0)))
    return linked.select(*LINKED_PITCHING_COLUMNS)


def player_lines(inputs: Inputs, scope: Scope, kind: str) -> DataFrame:
    """Line copies of ``kind`` 'batting' or 'pitching' with the player they link to."""
    lines = batting_copies(inputs, scope) if kind == "batting" else pitching_copies(inputs, scope)
    return lines_by_player(lines, inputs.players)

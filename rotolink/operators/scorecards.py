"""Team totals and scorecards from linked rows.

Totals are plain sums, so they are computed in three steps: per player-day, per
team and day, and per team and period.  A sum of only NULLs stays NULL in every
step, so the split does not change any result.

Slots outnumber everything else.  They are moved once, by day, so that a team's
day stays together and is summed where it lands; the far fewer player-days are
sent to every share of the teams of their day instead.  Rates are ratios of team
sums, never means of player rates; a NULL operand or a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolink.operators.linkage import PLAYER_DAY, lines_by_player, spread
from rotolink.schemas import SLOT_KEY, TEAM_KEY

# A day's teams are dealt to so many shares, each of which gets the day's player totals.
SHARES = 8

BATTING_SUMS = ["R", "H", "RBI", "HR", "SB", "AB", "HBP", "BB", "PA", "SH", "doubles", "triples"]
PITCHING_SUMS = ["BB", "W", "ER9", "WH", "IPS", "K", "H", "HR", "SV", "HLD", "QS"]


def _batting_line_terms() -> dict[str, Column]:
    terms = {c: F.col(c) for c in BATTING_SUMS}
    terms["singles"] = F.col("H") - (F.col("doubles") + F.col("triples") + F.col("HR"))
    return terms


def _pitching_line_terms() -> dict[str, Column]:
    return {
        "BB": F.col("BB"),
        "W": F.col("W"),
        "ER9": F.col("ER") * 9,
        "WH": F.col("BB") + F.col("H"),
        "IPS": F.col("innings"),
        "K": F.col("SO"),
        "H": F.col("H"),
        "HR": F.col("HR"),
        "SV": F.col("SV"),
        "HLD": F.col("HLD"),
        "QS": F.coalesce(F.col("QS"), F.lit(0)),
    }


def player_day_totals(lines: DataFrame, players: DataFrame, kind: str) -> DataFrame:
    """Number of ``lines`` and their summed columns per (day_period, player_id) that they link to."""
    terms = _batting_line_terms() if kind == "batting" else _pitching_line_terms()
    return lines_by_player(lines, players).groupBy(*PLAYER_DAY).agg(
        F.count("*").alias("lines"), *[F.sum(t).alias(n) for n, t in terms.items()])


def team_day_totals(slots: DataFrame, lines: DataFrame, players: DataFrame, kind: str) -> DataFrame:
    """Sums per (league_id, team_id, day_period) over the distinct slots of a team's day.

    A share's rows are sorted by player: the player's totals of the day come first, then the slots that hold the player,
    copies of a slot side by side.  A team whose slots link to no line keeps its row, with 0 quality starts and NULL in
    the other sums.
    """
    totals = player_day_totals(lines, players, kind).dropna(subset=PLAYER_DAY)
    names = [c for c in totals.columns if c not in PLAYER_DAY]
    held = slots.select(*SLOT_KEY, "player_id").dropna(subset=["league_id", "team_id"]).withColumn(
        "share", F.pmod(F.xxhash64("league_id", "team_id"), F.lit(SHARES)).cast("int"))
    scored = totals.select(*PLAYER_DAY, F.struct(*names).alias("totals"),
                           F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    player = Window.partitionBy("day_period", "share", "player_id").orderBy("league_id", "team_id", "slot_no")
    slot = F.struct("league_id", "team_id", "slot_no")
    rows = spread(held.unionByName(scored, allowMissingColumns=True), "day_period", "share").select(
        "league_id", "team_id", "day_period", "share", F.first("totals").over(player).alias("totals"),
        F.lag(slot).over(player).eqNullSafe(slot).alias("copy"))
    days = rows.where("league_id IS NOT NULL AND NOT copy").groupBy("league_id", "team_id", "day_period", "share").agg(
        *[F.sum(F.col("totals")[n]).alias(n) for n in names]).drop("share")
    return days.fillna(0, ["QS"]) if kind == "pitching" else days


def team_totals(days: DataFrame, teams: DataFrame, by: list[str]) -> DataFrame:
    """Sums of team days per listed team and the ``by`` columns of ``days`` (e.g. ``week_period``)."""
    team = ["league_id", "team_id"]
    names = [c for c in days.columns if c not in (*team, "day_period", "week_period")]
    sums = days.groupBy(*team, *by).agg(*[F.sum(n).alias(n) for n in names])
    out = sums.join(teams.select(*TEAM_KEY).distinct(), team).select(*TEAM_KEY, *by, *names)
    return out.withColumn("IPS", F.col("IPS").cast("decimal(18,2)")) if "IPS" in names else out


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def batting_scorecard(totals: DataFrame, by: list[str]) -> DataFrame:
    obp = _ratio(F.col("BB") + F.col("H") + F.col("HBP") - F.col("SH"), F.col("PA"))
    slg = _ratio(
        F.col("singles") + 2 * F.col("doubles") + 3 * F.col("triples") + 4 * F.col("HR"), F.col("AB")
    )
    return totals.select(
        *TEAM_KEY,
        *by,
        "R",
        "HR",
        "RBI",
        "SB",
        _ratio(F.col("H"), F.col("AB")).alias("BAVG"),
        obp.alias("OBP"),
        slg.alias("SLG"),
        (obp + slg).alias("OPS"),
    )


def pitching_scorecard(totals: DataFrame, by: list[str]) -> DataFrame:
    return totals.select(
        *TEAM_KEY,
        *by,
        "K",
        _ratio(F.col("ER9"), F.col("IPS")).alias("ERA"),
        _ratio(F.col("WH"), F.col("IPS")).alias("WHIP"),
        F.col("HR").alias("HRA"),
        "SV",
        "HLD",
        (F.col("SV") + F.col("HLD")).alias("SVHD"),
        (3 * F.col("QS") + 2 * F.col("W")).alias("WQS4"),
    )


BATTING_TOTAL_COLUMNS = [
    "R", "H", "RBI", "HR", "SB", "AB", "HBP", "BB", "PA", "SH", "doubles", "triples", "singles",
]
PITCHING_TOTAL_COLUMNS = ["BB", "W", "ER9", "WH", "IPS", "K", "H", "HR", "SV", "HLD", "QS"]

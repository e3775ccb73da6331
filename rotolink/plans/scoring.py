"""Team totals and scorecards for one period, every week, every day or the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotolink.operators import scorecards as sc
from rotolink.operators.calendar import day_to_week
from rotolink.plans.inputs import Inputs
from rotolink.plans.linked import Scope, scope_for, team_days


def period_totals(spark: SparkSession, root: str, kind: str, period_type: str = "week",
                  period: int | None = None) -> DataFrame:
    inputs = Inputs(spark, root)
    return sc.team_totals(team_days(inputs, scope_for(inputs, period_type, period), kind), inputs.teams, by=[])


def season_totals(spark: SparkSession, root: str, kind: str, by: str | None) -> DataFrame:
    """Totals over the calendar's day periods, per team and optionally per week or day period."""
    inputs = Inputs(spark, root)
    days = team_days(inputs, Scope(), kind).join(day_to_week(inputs.calendar), "day_period")
    return sc.team_totals(days, inputs.teams, by=[by] if by else [])


def _card(kind: str, totals: DataFrame, by: list[str]) -> DataFrame:
    if kind == "batting":
        return sc.batting_scorecard(totals, by)
    return sc.pitching_scorecard(totals, by)


def batting_scorecard(spark: SparkSession, root: str, period_type: str = "week",
                      period: int | None = None) -> DataFrame:
    """Team batting scorecard of one day or week, for every team of every league."""
    return _card("batting", period_totals(spark, root, "batting", period_type, period), [])


def pitching_scorecard(spark: SparkSession, root: str, period_type: str = "week",
                       period: int | None = None) -> DataFrame:
    """Team pitching scorecard of one day or week, for every team of every league."""
    return _card("pitching", period_totals(spark, root, "pitching", period_type, period), [])


def weekly_batting_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("batting", season_totals(spark, root, "batting", "week_period"), ["week_period"])


def weekly_pitching_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("pitching", season_totals(spark, root, "pitching", "week_period"), ["week_period"])


def daily_batting_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("batting", season_totals(spark, root, "batting", "day_period"), ["day_period"])


def daily_pitching_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("pitching", season_totals(spark, root, "pitching", "day_period"), ["day_period"])


def season_batting_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("batting", season_totals(spark, root, "batting", None), [])


def season_pitching_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return _card("pitching", season_totals(spark, root, "pitching", None), [])


def team_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed batting counts per team and scoring week, the inputs of the rates."""
    return season_totals(spark, root, "batting", "week_period").select(
        "league_id", "team_id", "team_name", "week_period", *sc.BATTING_TOTAL_COLUMNS
    )


def team_pitching_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed pitching counts per team and scoring week, holds and quality starts included."""
    return season_totals(spark, root, "pitching", "week_period").select(
        "league_id", "team_id", "team_name", "week_period", *sc.PITCHING_TOTAL_COLUMNS
    )

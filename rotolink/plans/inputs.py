"""The landed tables of one run, read once and shared by the jobs of that run."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rotolink.operators.calendar import validate_calendar
from rotolink.sources import tables


class Inputs:
    """Lazy handles on the landed tables below ``root``.

    The calendar is validated once per run; it is then a broadcast dimension.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def calendar(self) -> DataFrame:
        return validate_calendar(tables.read_calendar(self.spark, self.root))

    @property
    def raw_calendar(self) -> DataFrame:
        return tables.read_calendar(self.spark, self.root)

    @property
    def teams(self) -> DataFrame:
        return tables.read_teams(self.spark, self.root)

    @property
    def players(self) -> DataFrame:
        return tables.read_players(self.spark, self.root)

    @property
    def roster_slots(self) -> DataFrame:
        return tables.read_roster_slots(self.spark, self.root)

    @property
    def crosswalk(self) -> DataFrame:
        return tables.read_crosswalk(self.spark, self.root)

    @property
    def batting_lines(self) -> DataFrame:
        return tables.read_batting_lines(self.spark, self.root)

    @property
    def pitching_lines(self) -> DataFrame:
        return tables.read_pitching_lines(self.spark, self.root)

    def pitches(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        return tables.read_pitches(self.spark, self.root, start, end)

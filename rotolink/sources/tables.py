"""Parquet readers for the landed tables, one ``read_<table>(spark, root)`` each.

``root`` is the folder holding ``<table>.parquet``.  Schemas are declared, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar")


def read_teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teams")


def read_players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def read_roster_slots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_slots")


def read_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crosswalk")


def read_batting_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batting_lines")


def read_pitching_lines(spark: SparkSession, root: str) -> DataFrame:
    """Pitching lines; a NaN in ``IP`` is a missing value and becomes NULL."""
    df = read_table(spark, root, "pitching_lines")
    return df.withColumn("IP", F.nanvl(F.col("IP"), F.lit(None).cast("double")))


def read_pitches(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Pitch events, optionally only those with ``start <= game_date <= end``.

    The date bounds are literals, so they are pushed into the Parquet scan.
    """
    df = read_table(spark, root, "pitches")
    if start is not None:
        df = df.where(F.col("game_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("game_date") <= F.lit(end))
    return df

"""Weekly pitching scorecards kept current while stat lines and pitches stream in.

Either feed can change a week that was reported long ago: a late line adds to it,
and late pitches revise who earned a hold.  Each batch therefore stores its rows,
finds the weeks they touch and recomputes only those, from the slots of their days.
Both feeds run in one query, so the stored tables have a single writer.

Below the sink, ``lines`` holds the lines by scoring week, ``outings`` the score
extremes of every pitcher and date by calendar week, and ``scorecards`` the result.
A week's rows are replaced as a whole, so readers open as many folders as there are
weeks, not batches.  A batch that is run again after a failure replaces what it had
stored, for which a sink must always be used with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rotolink import schemas
from rotolink.operators.lines import attach_periods, with_pitching_derivations
from rotolink.plans.inputs import Inputs
from rotolink.plans.upsert import WEEK_PARTITIONS, scorecards_of_weeks
from rotolink.plans.versions import read_published, replace_partitions

LINES = f"{schemas.PITCHING_LINES}, week_period INT, batch_id BIGINT"
OUTING_COLUMNS = ["pitcher", "game_date", "fld_score", "bat_score", "post_fld_score", "post_bat_score"]
OUTINGS = "pitcher BIGINT, game_date DATE, fld_score INT, bat_score INT, post_fld_score INT, post_bat_score INT, monday DATE"
SCORECARDS = ("league_id STRING, team_id STRING, team_name STRING, week_period INT, K BIGINT, ERA DOUBLE, "
              "WHIP DOUBLE, HRA BIGINT, SV BIGINT, HLD BIGINT, SVHD BIGINT, WQS4 BIGINT")


def outings(pitches: DataFrame) -> DataFrame:
    """Score extremes per pitcher and date, under the names of the pitches' columns.

    They stand for the pitches wherever holds are derived, and extremes of extremes are exact.
    """
    return pitches.where("game_date IS NOT NULL").groupBy("pitcher", "game_date").agg(
        *[F.min(c).alias(c) for c in ("fld_score", "bat_score")],
        *[F.max(c).alias(c) for c in ("post_fld_score", "post_bat_score")],
    ).withColumn("monday", F.date_trunc("week", "game_date").cast("date"))


class StreamedInputs(Inputs):
    """The landed tables, with pitching lines and pitches as far as they have streamed in."""

    def __init__(self, spark: SparkSession, root: str, sink: str):
        super().__init__(spark, root)
        self.sink = sink

    @property
    def stored_lines(self) -> DataFrame:
        return read_published(self.spark, f"{self.sink}/lines", StructType.fromDDL(LINES), WEEK_PARTITIONS)

    @property
    def pitching_lines(self) -> DataFrame:
        return self.stored_lines.drop("week_period", "batch_id")

    def pitches(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        stored = read_published(self.spark, f"{self.sink}/outings", StructType.fromDDL(OUTINGS), ["monday"])
        if start is not None:
            stored = stored.where(F.col("game_date") >= F.lit(start))
        return stored if end is None else stored.where(F.col("game_date") <= F.lit(end))


def _absorb(inputs: StreamedInputs, lines: DataFrame, pitches: DataFrame, batch_id: int) -> None:
    """Store the rows of one batch and recompute the scorecards of the weeks they touch."""
    dated = attach_periods(lines, inputs.calendar).drop("day_period").withColumn("batch_id", F.lit(batch_id).cast("long"))
    earlier = inputs.stored_lines.where(F.col("batch_id") < batch_id)
    weeks = dated.select("week_period").distinct()
    replace_partitions(earlier.unionByName(dated), f"{inputs.sink}/lines", WEEK_PARTITIONS, weeks)

    fresh = outings(pitches)
    mondays = fresh.select("monday").distinct()
    known = inputs.pitches().join(mondays, "monday", "left_semi")
    replace_partitions(outings(known.unionByName(fresh)), f"{inputs.sink}/outings", ["monday"], mondays)

    candidates = with_pitching_derivations(inputs.stored_lines).where("hold_candidate = 1")
    revised = candidates.join(fresh.select(F.col("pitcher").alias("mlb_id"), "game_date"), ["mlb_id", "game_date"], "left_semi")
    # At most one row for each week of the season.
    touched = [row["week_period"] for row in weeks.union(revised.select("week_period")).distinct().collect()]
    if touched:
        # Every line has its strikeouts, so only teams without any line lack them.
        cards = scorecards_of_weeks(inputs, touched, "pitching").where("K IS NOT NULL")
        chosen = inputs.spark.createDataFrame([(week,) for week in touched], "week_period INT")
        replace_partitions(cards, f"{inputs.sink}/scorecards", WEEK_PARTITIONS, chosen)


def start_weekly_pitching(spark: SparkSession, root: str, lines: DataFrame, pitches: DataFrame, sink: str,
                          checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the scorecards below ``sink`` current with the streams ``lines`` and ``pitches``."""
    inputs = StreamedInputs(spark, root, sink)
    feed = lines.select(F.struct("*").alias("line")).unionByName(
        pitches.select(F.struct(*OUTING_COLUMNS).alias("pitch")), allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _absorb(inputs, batch.where("line IS NOT NULL").select("line.*"),
                batch.where("pitch IS NOT NULL").select("pitch.*"), batch_id)
        batch.unpersist()

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_weekly_pitching(spark: SparkSession, sink: str) -> DataFrame:
    """The stored scorecard of every team and week with at least one linked line."""
    return read_published(spark, f"{sink}/scorecards", StructType.fromDDL(SCORECARDS), WEEK_PARTITIONS)

"""Data-quality and linkage audit reports over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.functions.folding import fold_key
from rotolink.operators import lines as line_ops
from rotolink.operators import rosters as roster_ops
from rotolink.operators.linkage import PLAYER_DAY, spread, with_player_days
from rotolink.plans.inputs import Inputs
from rotolink.plans.linked import (
    ROLES, Scope, linked_batting_rows, linked_pitching_rows, pitching_lines_with_holds, player_lines, role_slots_to_link,
)
from rotolink.schemas import SLOT_KEY


def crosswalk_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed ids on more than one crosswalk row, which multiply that player's lines."""
    ids = line_ops.crosswalk_ids(Inputs(spark, root).crosswalk).where(F.col("mlb_id").isNotNull())
    return (
        ids.groupBy("mlb_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("mapped_id").alias("n_mapped_ids"))
        .where(F.col("n_rows") > 1)
    )


def stale_crosswalk_ids(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk mappings whose platform id matches no directory player."""
    inputs = Inputs(spark, root)
    ids = line_ops.crosswalk_ids(inputs.crosswalk).where(F.col("mapped_id").isNotNull())
    known = inputs.players.select(F.col("player_id").alias("mapped_id"))
    return (
        ids.join(known, "mapped_id", "left_anti")
        .groupBy("mapped_id", "mlb_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Platform players mapped to two or more feed ids."""
    ids = line_ops.crosswalk_ids(Inputs(spark, root).crosswalk).where(
        F.col("mapped_id").isNotNull() & F.col("mlb_id").isNotNull()
    ).distinct()
    return (
        ids.groupBy("mapped_id")
        .agg(F.count(F.lit(1)).alias("n_mlb_ids"), F.array_sort(F.collect_list("mlb_id")).alias("mlb_ids"))
        .where(F.col("n_mlb_ids") >= 2)
    )


def roster_fetch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Team-days without a snapshot inside the span of day periods a team was fetched."""
    inputs = Inputs(spark, root)
    present = inputs.roster_slots.join(
        inputs.teams.select("league_id", "team_id"), ["league_id", "team_id"], "left_semi"
    ).select("league_id", "team_id", "day_period").distinct()
    spans = present.groupBy("league_id", "team_id").agg(
        F.min("day_period").alias("lo"), F.max("day_period").alias("hi")
    )
    expected = spans.select(
        "league_id", "team_id", F.explode(F.sequence("lo", "hi")).alias("day_period")
    ).join(inputs.calendar.select("day_period").distinct(), "day_period", "left_semi")
    return expected.join(present, ["league_id", "team_id", "day_period"], "left_anti").select(
        "league_id", "team_id", "day_period"
    )


def repeated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Team snapshots landed more than once."""
    slots = Inputs(spark, root).roster_slots.select(*SLOT_KEY)
    copies = slots.repartition(*roster_ops.SNAPSHOT).groupBy(*SLOT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy(*roster_ops.SNAPSHOT)
        .agg(F.max("n").alias("copies"), F.countDistinct("slot_no").alias("slots"))
        .where(F.col("copies") > 1)
    )


def roster_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Every status value with its number of slots and whether linkage counts it active."""
    slots = Inputs(spark, root).roster_slots.select(*SLOT_KEY, "status").distinct()
    return slots.groupBy("status").agg(
        F.count(F.lit(1)).alias("slots"),
        F.max(F.when(roster_ops.is_active(), 1).otherwise(0)).alias("counted_active"),
    )


def unknown_roster_players(spark: SparkSession, root: str) -> DataFrame:
    """Rostered player ids missing from the directory."""
    inputs = Inputs(spark, root)
    slots = inputs.roster_slots.join(inputs.players.select("player_id"), "player_id", "left_anti")
    per_slot = slots.select("player_id", *SLOT_KEY, "status").distinct()
    return per_slot.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(roster_ops.is_active()).alias("active_slots"),
        F.countDistinct("league_id").alias("leagues"),
    )


def directory_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Directory players whose names are equal ignoring case and accents."""
    players = Inputs(spark, root).players.where(F.col("roster_name").isNotNull())
    return (
        players.groupBy(fold_key(F.col("roster_name")).alias("folded_name"))
        .agg(F.count(F.lit(1)).alias("n_players"), F.array_sort(F.collect_list("player_id")).alias("player_ids"))
        .where(F.col("n_players") >= 2)
    )


def feed_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar date, the rows landed by each feed, exposing missing and doubled files."""
    inputs = Inputs(spark, root)
    bat = inputs.batting_lines
    bat_counts = bat.groupBy(F.col("stat_date").alias("cal_date")).agg(F.count(F.lit(1)).alias("batting_rows"))
    bat_distinct = bat.distinct().groupBy(F.col("stat_date").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("batting_distinct")
    )
    pitch_counts = inputs.pitching_lines.groupBy(F.col("stat_date").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("pitching_rows")
    )
    pitches = inputs.pitches().groupBy(F.col("game_date").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("pitch_rows")
    )
    out = inputs.calendar.select("cal_date")
    for part in (bat_counts, bat_distinct, pitch_counts, pitches):
        out = out.join(part, "cal_date", "left")
    counts = ["batting_rows", "batting_distinct", "pitching_rows", "pitch_rows"]
    return out.select("cal_date", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts))


def unscored_hold_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Hold candidates that cannot earn a hold: no readable date, no id, or no pitches."""
    inputs = Inputs(spark, root)
    derived = line_ops.with_pitching_derivations(inputs.pitching_lines).where(F.col("hold_candidate") == 1)
    outings = inputs.pitches().select(
        F.col("pitcher").alias("mlb_id"), "game_date", F.lit(True).alias("_pitched")
    ).distinct()
    joined = derived.join(outings, ["mlb_id", "game_date"], "left")
    reason = (
        F.when(F.col("game_date").isNull(), F.lit("no_date"))
        .when(F.col("mlb_id").isNull(), F.lit("no_id"))
        .when(F.col("_pitched").isNull(), F.lit("no_pitches"))
    )
    return joined.select(
        "stat_date", "stat_name", "mlb_id", "date_text", "game_date", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _slots_with(inputs: Inputs, kind: str, facts: DataFrame) -> DataFrame:
    """Active slots of the role with the ``found`` facts about their player and day."""
    slots = role_slots_to_link(inputs, Scope(), ROLES[kind])
    return with_player_days(slots, facts, inputs.players).withColumn("role", F.lit(ROLES[kind]))


def _slot_link_flags(inputs: Inputs, kind: str) -> DataFrame:
    """Per slot of the role: linked by id, by name, or not at all."""
    flags = player_lines(inputs, Scope(), kind).groupBy(*PLAYER_DAY).agg(
        F.max(1 - F.col("unmapped")).alias("by_id"), F.max("unmapped").alias("by_name"))
    slots = _slots_with(inputs, kind, flags)
    return slots.select(
        "*", *(F.coalesce(F.col("found")[0][c], F.lit(0)).alias(c) for c in ("by_id", "by_name")),
        F.col("found").isNotNull().cast("int").alias("linked"))


def linkage_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per league and day period, active slots linked by id, by name, or not at all."""
    inputs = Inputs(spark, root)
    flags = _slot_link_flags(inputs, "batting").unionByName(_slot_link_flags(inputs, "pitching"))
    return flags.groupBy("league_id", "day_period").agg(
        F.count(F.lit(1)).alias("active_slots"),
        F.sum("by_id").cast("bigint").alias("by_id"),
        F.sum("by_name").cast("bigint").alias("by_name"),
        F.sum(1 - F.col("linked")).cast("bigint").alias("unlinked"),
    )


def unlinked_active_slots(spark: SparkSession, root: str) -> DataFrame:
    """Active slots that received no stat line in their day period."""
    inputs = Inputs(spark, root)
    flags = _slot_link_flags(inputs, "batting").unionByName(_slot_link_flags(inputs, "pitching"))
    return flags.where(F.col("linked") == 0).select(
        *SLOT_KEY, "role", "player_id", "position", "roster_name"
    )


def name_matched_links(spark: SparkSession, root: str) -> DataFrame:
    """Links made by cleaned name instead of id, where a wrong player can be credited."""
    inputs = Inputs(spark, root)
    line = ["stat_date", "stat_name", "mlb_id", "match_name"]
    parts = []
    for kind in ("batting", "pitching"):
        named = player_lines(inputs, Scope(), kind).where("unmapped = 1").select(*PLAYER_DAY, *line)
        parts.append(_slots_with(inputs, kind, named).select(*SLOT_KEY, "role", "player_id", "roster_name", F.inline("found")))
    return parts[0].unionByName(parts[1])


def multi_line_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots credited with more than one stat line for one date."""
    inputs = Inputs(spark, root)
    parts = []
    for kind in ("batting", "pitching"):
        per_date = player_lines(inputs, Scope(), kind).groupBy(*PLAYER_DAY, "stat_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("stat_name").alias("n_names"),
            F.countDistinct("mlb_id").alias("n_ids"),
        ).where(F.col("n_rows") > 1)
        parts.append(_slots_with(inputs, kind, per_date).select(*SLOT_KEY, "role", F.inline("found")))
    return parts[0].unionByName(parts[1])


def linked_slot_partition_check(spark: SparkSession, root: str) -> DataFrame:
    """Active slots not in exactly one of linked batting and linked pitching."""
    inputs = Inputs(spark, root)
    active = roster_ops.active_slots(inputs.roster_slots, inputs.teams)
    parts = {"active": active, "bat_rows": linked_batting_rows(inputs), "pitch_rows": linked_pitching_rows(inputs)}
    rows = reduce(DataFrame.unionByName, [df.select(*SLOT_KEY, F.lit(name).alias("part")) for name, df in parts.items()])
    counted = spread(rows, *roster_ops.TEAM).groupBy(*SLOT_KEY).agg(
        *[F.count_if(F.col("part") == name).alias(name) for name in parts])
    return counted.where((F.col("active") > 0) & ((F.col("bat_rows") > 0) == (F.col("pitch_rows") > 0))).drop("active")


def hold_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Dated pitching lines with derivations and holds attached, season-wide."""
    return pitching_lines_with_holds(Inputs(spark, root), Scope())

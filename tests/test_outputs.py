"""Exports, stored-table refreshes, landed-file readers, streaming and plan shape."""

import contextlib
import datetime as dt
import io
import json

import pytest

from rotolink import schemas
from rotolink.plans import audits, ownership, scoring, standings, stints
from rotolink.plans.linked import  scope_for
from tests import golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return golden.land(spark, str(tmp_path_factory.mktemp("golden_out")))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
                                 audits.repeated_snapshots])
def test_slots_are_moved_whole_snapshots_or_player_days_at_a_time(spark, data_dir, job):
    """Slots dealt out one by one are merged in every task first, to no use, and compress badly."""
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("team_id" in line for line in moves) and not any("slot_no" in line for line in moves)


def test_repeated_snapshots_counts_copies(spark, tmp_path):
    """Of team ``a``, one slot landed three times and one twice on the first day."""
    rows = [("l", day, team, slot, f"p{slot}", None, "ACTIVE", dt.datetime(2024, 4, 1))
            for team, day, times in (("a", 1, (3, 2)), ("a", 2, (1, 1)), ("b", 1, (1, 1))) for slot, n in enumerate(times) for _ in range(n)]
    spark.createDataFrame(rows, schemas.ROSTER_SLOTS).write.parquet(f"{tmp_path}/roster_slots.parquet")
    assert [tuple(row) for row in audits.repeated_snapshots(spark, str(tmp_path)).collect()] == [("l", 1, "a", 3, 2)]


def test_ownership_moves_a_teams_week_once(spark, data_dir):
    plan = ownership.player_ownership(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("team_id" in line and "player_id" in line for line in moves) and "SortAggregate" not in plan


def _slot_moves(df) -> int:
    """How often the plan moves slots, or what becomes of them, between their scan and the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [next((i for i, c in enumerate(line) if c.isalnum()), 0) for line in lines]
    counts = []
    for at, line in enumerate(lines):
        if "FileScan parquet [league_id" in line:
            level, moves = depth[at], 0
            for above in range(at - 1, -1, -1):
                if depth[above] < level:
                    level, moves = depth[above], moves + ("Exchange" in lines[above])
            counts.append(moves)
    return max(counts)


@pytest.mark.parametrize("job, most", [
    (scoring.weekly_batting_scorecards, 4),
    (audits.linked_slot_partition_check, 3),
    (scoring.daily_batting_scorecards, 3),
    (scoring.season_batting_scorecards, 3),
    (audits.unlinked_active_slots, 2),
])
def test_slots_are_not_moved_again_for_teams_and_players(spark, data_dir, job, most):
    """Also with more teams and players than Spark broadcasts."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _slot_moves(job(spark, f"{data_dir}/sf0.001")) <= most
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stints_sort_the_slots_once(spark, data_dir):
    """Every further sort holds all slots of a task in memory again."""
    plan = stints.roster_stints(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1


def test_standings_move_the_cards_once(spark):
    """Made-up cards of three teams: two share the best runs, and the cards only meet and are then dealt by league and week."""
    team = "league_id STRING, team_id STRING, team_name STRING, week_period INT, "
    batting, pitching = standings.CATEGORIES[:8], standings.CATEGORIES[8:]
    cards = [spark.createDataFrame(
        [("l", name, name, 1, runs, *[1.0] * (len(kind) - 1)) for name, runs in (("a", 2.0), ("b", 2.0), ("c", None))],
        team + ", ".join(f"{c} DOUBLE" for c in kind)) for kind in (batting, pitching)]
    table = standings.standings(*cards)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert sorted((r.team_id, r.R_points, r.K_points, r.ERA_points, r.total_points, r.place) for r in table.collect()) == [
        ("a", 2.5, 2.5, 2.0, 33.0, 1), ("b", 2.5, 2.5, 2.0, 33.0, 1), ("c", 1.0, 1.0, 2.0, 30.0, 3)]

"""The hand-worked league: linkage, innings, holds and both scorecards."""

import pytest

from rotolink.plans import scoring, teams
from rotolink.plans.inputs import Inputs
from rotolink.plans.linked import linked_batting_rows, linked_pitching_rows, scope_for
from tests import golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return golden.land(spark, str(tmp_path_factory.mktemp("golden")))


def _day171(spark, root):
    inputs = Inputs(spark, root)
    return inputs, scope_for(inputs, "day", 171)


def test_linked_batting_rows(spark, root):
    inputs, scope = _day171(spark, root)
    rows = linked_batting_rows(inputs, scope).collect()
    by_player = {}
    for r in rows:
        by_player.setdefault(r["player_id"], []).append(r)
    assert len(rows) == 7
    assert sorted(r["mlb_id"] for r in by_player["b1"]) == [101, 101, 110]
    assert [r["unmapped"] for r in by_player["b2"]] == [1]
    assert by_player["b2"][0]["match_name"] == "Pena, Jose"
    assert by_player["b9"][0]["mlb_id"] == 109 and by_player["b9"][0]["roster_name"] is None
    assert by_player["b3"][0]["stat_name"] is None
    assert by_player["b4"][0]["stat_name"] is None
    assert "b5" not in by_player


def test_linked_pitching_rows(spark, root):
    inputs, scope = _day171(spark, root)
    rows = linked_pitching_rows(inputs, scope).collect()
    assert len(rows) == 8
    holds = sorted((r["player_id"], str(r["stat_date"])) for r in rows if r["HLD"] == 1)
    assert holds == [("p2", "2024-09-14"), ("p5", "2024-09-14")]
    ames = [r for r in rows if r["player_id"] == "p1"][0]
    assert ames["QS"] == 1 and float(ames["innings"]) == 6.0
    dunn = [r for r in rows if r["player_id"] == "p4"][0]
    assert dunn["QS"] == 0 and float(dunn["innings"]) == 5.66
    assert all(r["hold_candidate"] in (0, 1) for r in rows)


def test_batting_scorecard(spark, root):
    card = {r["team_id"]: r for r in scoring.batting_scorecard(spark, root, "day", 171).collect()}
    t1, t2, t3 = card["t1"], card["t2"], card["t3"]
    assert (t1["R"], t1["HR"], t1["RBI"], t1["SB"]) == (3, 1, 4, 1)
    assert t1["BAVG"] == pytest.approx(4 / 13)
    assert t1["OBP"] == pytest.approx(5 / 16)
    assert t1["SLG"] == pytest.approx(10 / 13)
    assert t1["OPS"] == pytest.approx(5 / 16 + 10 / 13)
    assert (t2["R"], t2["SB"], t2["BAVG"], t2["OBP"], t2["SLG"]) == (1, 1, None, 1.0, None)
    assert all(t3[c] is None for c in ["R", "HR", "RBI", "SB", "BAVG", "OBP", "SLG", "OPS"])


def test_pitching_scorecard(spark, root):
    card = {r["team_id"]: r for r in scoring.pitching_scorecard(spark, root, "day", 171).collect()}
    t1, t2, t3 = card["t1"], card["t2"], card["t3"]
    assert (t1["K"], t1["HRA"], t1["SV"], t1["HLD"], t1["SVHD"], t1["WQS4"]) == (11, 1, 1, 1, 2, 5)
    assert t1["ERA"] == pytest.approx(27 / 8.99)
    assert t1["WHIP"] == pytest.approx(10 / 8.99)
    assert (t2["K"], t2["SV"], t2["HLD"], t2["SVHD"], t2["WQS4"]) == (6, None, 1, None, None)
    assert t2["ERA"] == pytest.approx(27 / 7.32)
    assert (t3["K"], t3["ERA"], t3["WHIP"], t3["HRA"], t3["HLD"]) == (0, None, None, 0, None)


def test_team_search(spark, root):
    def found(term):
        return teams.team_search(spark, root, term).first()["team_id"]

    assert found("river") == "t2"
    assert found("OTTER") == "t1"
    assert found("") == "t3"
    assert found("zebra") is None

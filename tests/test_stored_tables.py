"""Stored tables and exports that are refreshed, fail halfway or find changed inputs."""

import pytest
from rotolink.plans.scoring import season_totals
from tests.golden import land

SCHEMA = "league STRING, day INT, n INT"


@pytest.mark.parametrize("kind", ["batting", "pitching"])
def test_scorecards_read_the_slots_once(spark, data_dir, kind):
    plan = season_totals(spark, f"{data_dir}/sf0.001", kind, "week_period")._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "slot_no" in line for line in plan.splitlines()) == 1

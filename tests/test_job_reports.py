"""What jobs store beside their rows: counts, reports and the audit."""

import datetime as dt

import pytest

from courtflow import jobs
from courtflow.sources.store import TableStore


@pytest.mark.parametrize("job", ["rosters", "team_ratings", "player_stats", "standings", "injury_report", "box_score_for_game"])
def test_unusable_input_is_reported(spark, small, tmp_path, job):
    rows = getattr(jobs, job)(spark, small, str(tmp_path))
    report = TableStore(spark, str(tmp_path)).read(f"{job}_report")
    assert "reason" in report.columns or job == "team_ratings"
    if "page_id" in report.columns and "page_id" in rows.columns and job in ("rosters", "standings"):
        assert rows.join(report, "page_id").count() == 0


def test_staged_shots_are_counted(spark, small, tmp_path):
    kept = jobs.stage_shots(spark, small, str(tmp_path)).count()
    counts = TableStore(spark, str(tmp_path)).read("stgshotchart_counts").first()
    assert counts.written == kept > 0 and counts.read == counts.removed + kept


def test_dimension_loads_count_their_rows(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = jobs.dim_match(spark, small, str(tmp_path)).count()
    assert tuple(store.read("dimmatch_counts").first()) == ("dimmatch", first, 0, first)
    jobs.dim_match(spark, small, str(tmp_path))
    assert tuple(store.read("dimmatch_counts").first()) == ("dimmatch", 0, first, first)
    teams = jobs.dim_team(spark, small, str(tmp_path)).count()
    assert tuple(store.read("dimteam_counts").first()) == ("dimteam", teams, 0, teams)

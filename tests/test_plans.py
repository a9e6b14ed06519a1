"""Plan checks: no cartesian products, no row-at-a-time Python, pushed-down scans."""

import pytest

from courtflow import jobs
from courtflow.session import checkpointed

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
JOBS = ["latest_pages", "shot_charts", "box_scores", "rosters", "resolve_game_pages", "fuzzy_match_names",
        "game_page_coverage", "page_landing_summary", "reconcile_roster_names", "stage_shots"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans(spark, small, monkeypatch):
    """A function from a job's name to the plans it runs: of each frame it stores on the way, and of its result."""
    stored = []

    def note(df):
        stored.append(plan_of(df))
        return checkpointed(df)

    for module in ("sources.pages", "plans.extract", "plans.lookups", "plans.players"):
        monkeypatch.setattr(f"courtflow.{module}.checkpointed", note)

    def run(name):
        result = plan_of(getattr(jobs, name)(spark, small))
        return [*stored, result]

    return run


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_row_python(plans, name):
    assert not [b for b in BAD for plan in plans(name) if b in plan]


def test_page_scan_reads_only_needed_columns_and_pushes_kind(plans):
    plan = plans("shot_charts")[0]
    assert "PushedFilters: [In(kind, [shot_chart])" in plan or "EqualTo(kind,shot_chart)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "fetched_at" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("name", ["shot_charts", "box_scores", "play_by_play", "rosters", "standings", "season_schedule", "team_stats"])
def test_pages_are_read_once(plans, name):
    scans = [line for plan in plans(name) for line in plan.splitlines() if "ReadSchema" in line and "html:" in line]
    assert len(scans) == 1


@pytest.mark.parametrize("name", ["player_stats_by_name", "game_logs_by_name", "player_splits_by_name", "box_score_players", "reconcile_roster_names"])
def test_html_is_never_shuffled_or_joined(plans, name):
    for plan in plans(name):
        for line in plan.splitlines():
            assert "html#" not in line or not any(x in line for x in ("Exchange", "Join", "Sort", "Aggregate")), line


def test_numbering_uses_no_single_partition_window(spark, small):
    plan = plan_of(jobs.clean_shots(spark, small))
    assert "SinglePartition" not in plan

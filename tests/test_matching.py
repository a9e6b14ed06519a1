"""Name matching: blocked fuzzy lookup against brute force, page keys, spellings."""

from pyspark.sql import functions as F
from courtflow.session import read_table


def test_reconcile_roster_names_equals_brute_force(spark, medium):
    from courtflow.plans import extract as E
    from courtflow.plans import staging as S
    from courtflow.sources import pages as P

    raw = read_table(spark, medium, "raw_pages")
    got = {(r.page_id, r.team, r.seq): r.player for r in E.reconcile_roster_names(raw).collect()}
    boxes = E.box_score_rows(P.latest_pages(raw, ["box_score"]), "GAME", "BASIC").select(
        "page_id", "team", "season", "seq", "player").collect()
    team_pages = P.newest_usable_by(raw, ["team", "season"], ["team"])
    roster = S.roster_rows(team_pages).filter(F.col("player").isNotNull()).select(
        "team", "season", "row_idx", "player").collect()
    by_team = {}
    for r in sorted(roster, key=lambda r: r.row_idx):
        by_team.setdefault((r.team, r.season), []).append(r.player)
    plain = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ ")
    want = {}
    for b in boxes:
        name = b.player
        if name is None or set(name) <= plain:
            want[(b.page_id, b.team, b.seq)] = name
            continue
        best, top = name, 0
        for cand in by_team.get((b.team, b.season), []):
            score = sum(x == y for x, y in zip(name, cand))
            if score > top:
                best, top = cand, score
        want[(b.page_id, b.team, b.seq)] = best
    assert got == want
    assert any(b.player and not set(b.player) <= plain for b in boxes)

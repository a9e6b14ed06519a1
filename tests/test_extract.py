"""Page jobs on pages made up for the tests, and the game-link join against brute force."""

import datetime as dt

from pyspark.sql import functions as F

from courtflow.plans import extract as E
from courtflow.plans import staging as S
from courtflow.session import read_table

RAW = ("page_id long, kind string, url string, status int, fetched_at timestamp, html string, "
       "team string, season int, game_date date, src_ord long")
T0 = dt.datetime(2024, 1, 1)


def pages(spark, rows):
    full = [(i, k, u, st, T0, h, tm, se, gd, o) for (i, k, u, st, h, tm, se, gd, o) in rows]
    return spark.createDataFrame(full, RAW)


def test_latest_pages_and_quarantine(spark):
    raw = pages(spark, [
        (1, "pbp", "https://s.test/c1/a", 200, "<table id='pbp'></table>", None, None, None, 1),
        (2, "pbp", "https://s.test/c1/a", 200, "<table id='pbp'><tr><td>x</td></tr></table>", None, None, None, 2),
        (3, "pbp", "https://s.test/c1/a", 503, None, None, None, None, 3),
        (4, "pbp", "https://s.test/c1/b", 200, "   ", None, None, None, 4),
        (5, "pbp", "https://s.test/c1/c", 200, "<!-- <table id=\"pbp\"></table> -->", None, None, None, 5),
        (6, "team", "https://s.test/c1/d", 200, "<table id='other'></table>", None, None, None, 6),
    ])
    from courtflow.sources.pages import latest_pages

    assert sorted(r.page_id for r in latest_pages(raw).collect()) == [2, 4, 5, 6]
    got = {r.page_id: r.reason for r in E.quarantine_failures(raw).collect()}
    assert got == {3: "http_503", 4: "empty_body", 6: "missing_content"}


def test_play_by_play_carries_periods(spark):
    # A play-by-play page made up for the test.
    html = ("<table id='pbp'><thead><tr><th>Time</th><th>A</th><th></th><th>Score</th><th></th><th>B</th></tr></thead>"
            "<tr><td>12:00.0</td><td>x</td><td></td><td>1-0</td><td></td><td></td></tr>"
            "<tr><th colspan=6>2nd Q</th></tr>"
            "<tr><td>11:00.0</td><td></td><td></td><td>1-2</td><td></td><td>y</td></tr>"
            "<tr><th colspan=6>1st OT</th></tr>"
            "<tr><td>4:00.0</td><td>z</td><td></td><td>3-2</td><td></td><td></td></tr></table>")
    raw = pages(spark, [(1, "pbp", "https://s.test/c1/p", 200, html, "AAA", 2024, dt.date(2024, 1, 2), 1)])
    got = [(r.quarter, r.period, r.home_action, r.away_action, r.home_score, r.away_score)
           for r in E.play_by_play(raw).orderBy("seq").collect()]
    assert got == [("1", 1, "x", None, 1, 0), ("2", 2, None, "y", 1, 2), ("1OT", 5, "z", None, 3, 2)]


def test_injury_rows(spark):
    # An injury report made up for the test.
    html = ("<table><tr><th>Player</th><th>Team</th><th>Update</th><th>Description</th></tr>"
            "<tr><td>A B</td><td>Gulls</td><td>Mon, Feb 6, 2017</td><td>Out (Knee) - Back soon.</td></tr>"
            "<tr><th>Player</th><th>Team</th><th>Update</th><th>Description</th></tr>"
            "<tr><td>C D</td><td>GULLS</td><td>Tue, Feb 7, 2017</td><td>Day-To-Day (Knee) - Sore.</td></tr>"
            "<tr><td>E F</td><td>Nobody</td><td>Tue, Feb 7, 2017</td><td>Out (Hip) - x</td></tr>"
            "<tr><td>G H</td><td>Gulls</td><td>Tue, Feb 7, 2017</td><td>Out - no brackets</td></tr></table>")
    raw = pages(spark, [(1, "injuries", "https://s.test/friv/injuries.html", 200, html, None, None, None, 1)])
    codes = spark.createDataFrame([("GULLS", "GUL")], "name string, code string")
    good, bad = E.injury_report(raw, codes)
    got = [tuple(r) for r in good.orderBy("seq").collect()]
    assert got == [
        (1, "A B", "GUL", dt.date(2017, 2, 6), "Out", "Knee", "Back soon."),
        (2, "C D", "GUL", dt.date(2017, 2, 7), "Day-To-Day", "Knee", "Sore."),
    ]
    assert sorted(r.reason for r in bad.collect()) == ["no_brackets", "unknown_team"]


def test_game_links_equal_brute_force(spark, medium):
    feed, codes, raw = (read_table(spark, medium, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    fast = {tuple(r) for r in E.resolve_game_pages(feed, codes, raw).collect()}
    games = S.scheduled_games(feed, codes).select("home_team", "away_team", "date").distinct()
    links = E.day_index_links(raw).filter(F.col("href").contains("boxscores"))
    j = games.join(links, games["date"] == links["game_date"], "left")
    hit = F.col("href").contains(F.col("home_team")) | F.col("href").contains(F.col("away_team"))
    brute = j.groupBy("home_team", "away_team", "date").agg(
        F.min_by(F.when(hit, F.col("href")), F.when(hit, F.struct("page_ord", "ord"))).alias("suffix"))
    assert fast == {tuple(r) for r in brute.collect()}
    assert any(r[3] is not None for r in fast)


def test_all_star_boxes_add_missing_selections_with_their_team(spark):
    # An all-star page and a player page made up for the test.
    box = ("<table><tr><th>Starters</th><th>Tm</th><th>MP</th><th>PTS</th></tr>"
           "<tr><td>{p}</td><td>AAA</td><td>20:00</td><td>10</td></tr>"
           "<tr><td>Team Totals</td><td></td><td>Totals</td><td></td></tr>"
           "<tr><td></td><td></td><td></td><td></td></tr></table>")
    html = ("<table id='line_score'><tr><th>x</th></tr><tr><td>1</td></tr></table>"
            "<div class='section_heading'><h2>Team East</h2></div>" + box.format(p="Kofi Orso") +
            "<div class='section_heading'><h2>Team West</h2></div>" + box.format(p="Uri Pellino") +
            "<ul class='page_index'><li><div><a href='/c1/players/o/orsoko01.html'>Kofi Orso</a> (East)</div></li>"
            "<li><div><a href='/c1/players/q/qzedza01.html'>Zed Qa</a> (West)</div></li></ul>")
    player = ("<h1><span>Zed Qa</span></h1><table id='per_game'><tr><th>Season</th><th>Tm</th><th>PTS</th></tr>"
              "<tr><td>2016-17</td><td>AAB</td><td>1</td></tr><tr><td>2017-18</td><td>AAC</td><td>2</td></tr>"
              "<tr><td>2017-18</td><td>AAD</td><td>3</td></tr><tr><td>Career</td><td></td><td>6</td></tr></table>")
    raw = pages(spark, [
        (1, "all_star", "https://s.test/c1/allstar/2018.html", 200, html, None, 2018, None, 1),
        (2, "player", "https://s.test/c1/players/q/qzedza01.html", 200, player, None, None, None, 2),
    ])
    out = E.all_star_box_scores(raw)
    played = {(r.team, r.player) for r in out.filter("played").collect()}
    assert played == {("Team East", "Kofi Orso"), ("Team West", "Uri Pellino")}
    added = [(r.team, r.player, r.tm) for r in out.filter("not played").collect()]
    assert added == [("Team West", "Zed Qa", "AAC")]
    assert out.filter("played and stat = 'MP'").count() == 2


def test_parsing_all_landings_then_keeping_the_newest_equals_the_reverse(spark, medium):
    from courtflow.sources import pages as P

    raw = read_table(spark, medium, "raw_pages")
    for kind in ("shot_chart", "box_score", "injuries"):
        before = P.extract_tables(P.latest_pages(raw, [kind]), keep=("page_id",))
        after = P.extract_tables(P.usable_pages(raw, [kind]), keep=("page_id",), newest=P.newest_landings(raw, [kind]))
        assert sorted(map(tuple, before.collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)


def test_game_page_coverage_equals_brute_force(spark, medium):
    feed, codes, raw = (read_table(spark, medium, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    got = {(r.home_team, r.away_team, r.date): tuple(r)[3:] for r in E.game_page_coverage(feed, codes, raw).collect()}
    games = {(r.home_team, r.away_team, r.date) for r in S.scheduled_games(feed, codes).collect()}
    pages = raw.filter(F.col("kind").isin("shot_chart", "box_score", "pbp")).select(
        "kind", "team", "game_date", "status", F.col("html").isNotNull().alias("has_html")).collect()
    want = {}
    for home, away, day in games:
        mine = [p for p in pages if p.team == home and p.game_date == day]
        usable = {p.kind for p in mine if p.status == 200 and p.has_html}
        want[(home, away, day)] = ("shot_chart" in usable, "box_score" in usable, "pbp" in usable, len(mine))
    assert got == want
    assert any(v[3] > 0 for v in want.values())


def test_standings_need_both_tables_but_not_their_rows(spark):
    # Standings pages made up for the test.
    head = "<thead><tr><th>Team</th><th>W</th></tr></thead>"
    east = f"<table id='standings_e'>{head}<tr><td>Reds</td><td>3</td></tr></table>"
    west = f"<table id='standings_w'>{head}</table>"
    day = dt.date(2024, 1, 2)
    raw = pages(spark, [
        (1, "standings", "https://s.test/s/1", 200, east + west, None, None, day, 1),
        (2, "standings", "https://s.test/s/2", 200, east, None, None, day, 2),
    ])
    rows, lacking = E.standings(raw)
    assert [(r.page_id, r.conference, r.seq, r.team, r.w) for r in rows.collect()] == [(1, "East", 1, "Reds", "3")]
    assert [r.page_id for r in lacking.collect()] == [2]

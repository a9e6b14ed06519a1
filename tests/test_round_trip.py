"""Round trips: rows rendered as pages made up for the test, then extracted again."""

import datetime as dt
import html as H

from courtflow.plans import extract as E

RAW = ("page_id long, kind string, url string, status int, fetched_at timestamp, html string, "
       "team string, season int, game_date date, src_ord long")


def table(tid, header, rows, top=None, comment=False, thead_rows=()):
    head = ""
    if top:
        head += "<tr class='over_header'>" + "".join(f"<th colspan='{n}'>{H.escape(t)}</th>" for t, n in top) + "</tr>"
    head += "<tr>" + "".join(f"<th>{H.escape(h)}</th>" for h in header) + "</tr>"
    body = ""
    for i, r in enumerate(rows):
        if i in thead_rows:
            body += "<tr class='thead'>" + "".join(f"<th>{H.escape(h)}</th>" for h in header) + "</tr>"
        body += "<tr>" + "".join(f"<td>{H.escape(c)}</td>" for c in r) + "</tr>"
    out = f"<table class='stats_table' id='{tid}'><thead>{head}</thead><tbody>{body}</tbody></table>"
    return f"<!--\n{out}\n-->" if comment else out


ROSTER_HEAD = ["No.", "Player", "Pos", "Ht", "Wt", "Birth Date", "", "Exp", "College"]
ROSTER = [
    ["7", "Ari Valé", "G", "6-2", "190", "October 25, 1993", "us", "R", "Dunmoor"],
    ["", "Bo O'Neil", "F", "6-8", "215 lb", "bad date", "", "", ""],
    ["00", "", "C", "7-0", "250", "May 5, 1990", "fr", "3", "X"],
    ["12", "Cy Moss Jr.", "C", "7-1", "260", "May 6, 1991", "ca ca", "10", "St. Corvin's"],
]
STAT_HEAD = ["", "G", "PTS", "FG%"]
TEAM_LINES = [["Team", "82", "9000", ".450"], ["Team/G", "", "109.8", ".450"], ["Lg Rank", "3", "4", "5"],
              ["Year/Year", "+1", "+2", "+3"], ["Opponent", "82", "8800", ".440"], ["Opponent/G", "", "107.3", ".440"],
              ["Lg Rank", "9", "8", "7"], ["Year/Year", "-1", "-2", "-3"]]
MISC_HEAD = ["", "W", "eFG%", "eFG%", "Arena", "Attendance"]
MISC = [["Team", "50", ".520", ".500", "Bay Hall", "18,000"], ["Lg Rank", "2", "3", "4", "", ""]]
PG_HEAD = ["Rk", "Player", "Age", "Pos", "G", "PTS"]
PG = [["1", "Ari Vale", "24", "G", "80", "20.1"], ["2", "Bo O'Neil", "25", "F", "70", "10.5"],
      ["", "Team Totals", "", "", "82", "109.8"]]


def team_page():
    return ("<h1><span>2024-25</span> <span>Gulls</span></h1>" + table("roster", ROSTER_HEAD, ROSTER, thead_rows=(2,))
            + table("team_and_opponent", STAT_HEAD, TEAM_LINES, comment=True)
            + table("team_misc", MISC_HEAD, MISC, top=[("", 2), ("Offense", 1), ("Defense", 1), ("", 2)], comment=True)
            + table("per_game", PG_HEAD, PG))


def raw_of(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, k, u, 200, t0, h, tm, se, gd, i) for i, k, u, h, tm, se, gd in rows], RAW)


def test_team_page_jobs_round_trip(spark):
    raw = raw_of(spark, [(1, "team", "https://s.test/c1/teams/GUL/2025.html", team_page(), "GUL", 2025, None)])
    got = [tuple(r)[4:] for r in E.rosters(raw)[0].orderBy("seq").collect()]
    want = []
    for r in ROSTER:
        if not r[1]:
            continue
        bd = dt.datetime.strptime(r[5], "%B %d, %Y").date() if r[5] != "bad date" else None
        want.append((r[0] or None, r[1], r[2], r[3], r[4], bd, r[6].upper(), r[7] or None, r[8] or None))
    assert got == want

    for fmt, label in E.TEAM_LABELS.items():
        got = {(r.pos, r.stat): r.value for r in E.team_stats(raw, fmt).collect()}
        line = next(r for r in TEAM_LINES[:4] if r[0] == label)
        assert got == {(i + 1, STAT_HEAD[i]): (line[i] or None) for i in range(1, len(STAT_HEAD))}
    for fmt, label in E.OPPONENT_LABELS.items():
        got = {(r.pos, r.stat): r.value for r in E.opponent_stats(raw, fmt).collect()}
        line = next(r for r in TEAM_LINES[4:] if r[0] == label)
        assert got == {(i + 1, STAT_HEAD[i]): (line[i] or None) for i in range(1, len(STAT_HEAD))}

    renamed = {"Arena": "ARENA", "Attendance": "ATTENDANCE"}
    for fmt, label in E.MISC_LABELS.items():
        got = {(r.pos, r.stat): r.value for r in E.team_misc(raw, fmt).collect()}
        line = next(r for r in MISC if r[0] == label)
        assert got == {(i + 1, renamed.get(MISC_HEAD[i], MISC_HEAD[i])): (line[i] or None)
                       for i in range(1, len(MISC_HEAD))}

    got = {(r.seq, r.player, r.stat): r.value for r in E.roster_stats(raw).collect()}
    # 'Ari Vale' is plain ASCII and kept; an accented roster spelling only replaces accented names.
    want = {(i + 1, row[1], PG_HEAD[j]): row[j] for i, row in enumerate(PG) for j in range(4, len(PG_HEAD))}
    assert got == want


BOX_HEAD = ["Starters", "MP", "PTS"]


def box(code, rows):
    return table(f"box-{code}-game-basic", BOX_HEAD, rows, top=[("", 1), ("Basic Box Score Stats", 2)],
                 thead_rows=(2,)).replace("<tr class='thead'><th>Starters</th>", "<tr class='thead'><th>Reserves</th>")


def test_box_scores_and_standings_round_trip(spark):
    home = [["Ari Valé", "30:00", "20"], ["Bo O'Neil", "Did Not Play", ""], ["Cy Moss", "10:00", "2"],
            ["Team Totals", "240", "22"]]
    away = [["Dee Ray", "35:00", "31"], ["Team Totals", "240", "31"]]
    page = box("GUL", home) + box("OWL", away) + table("box-GUL-q1-basic", BOX_HEAD, [["x", "1", "1"]])
    east = [["Gulls*", "50", "32", ".610", "", "51", "31", "110.1", "105.2"]]
    west = [["Owls", "40", "42", ".488", "10.0", "39", "43", "101.0", "103.0"]]
    head = ["Eastern Conference", "W", "L", "W/L%", "GB", "PW", "PL", "PS/G", "PA/G"]
    st = table("standings_e", head, east) + table("standings_w", head, west)
    lone = table("standings_e", head, east)
    day = dt.date(2025, 1, 2)
    raw = raw_of(spark, [
        (1, "box_score", "https://s.test/c1/boxscores/202501020GUL.html", page, "GUL", 2025, day),
        (2, "standings", "https://s.test/c1/friv/standings.fcgi?d=1", st, None, 2025, day),
        (3, "standings", "https://s.test/c1/friv/standings.fcgi?d=2", lone, None, 2025, day),
    ])
    got = {(r.team, r.player, r.stat): r.value for r in E.box_scores(raw).collect()}
    want = {}
    for code, rows in (("GUL", home), ("OWL", away)):
        for r in rows:
            for j in (1, 2):
                want[(code, r[0], BOX_HEAD[j])] = r[j] or None
    assert got == want
    out, lacking = E.standings(raw)
    got = sorted((r.page_id, r.conference, r.team, r.w, r.gb, r.pa_g) for r in out.collect())
    assert got == [(2, "East", "Gulls*", "50", None, "105.2"), (2, "West", "Owls", "40", "10.0", "103.0")]
    assert [r.page_id for r in lacking.collect()] == [3]


def test_logs_splits_draft_ratings_schedule_round_trip(spark):
    from pyspark.sql import functions as F

    log_head = ["Rk", "G", "Date", "Age", "Tm", "", "Opp", "", "PTS"]
    logs = [["1", "1", "2024-10-22", "24-100", "GUL", "@", "OWL", "W (+3)", "20"],
            ["2", "", "2024-10-24", "24-102", "GUL", "", "OWL", "L (-2)", ""]]
    split_head = ["Split", "Value", "G", "PTS", "MP", "PTS"]
    split_top = [("", 2), ("Totals", 2), ("Per Game", 2)]
    splits = [["Place", "Home", "10", "200", "30:00", "20.0"], ["", "Road", "9", "90", "20:00", "10.0"],
              ["Total", "Total", "19", "290", "25:00", "15.3"]]
    draft_head = ["Rk", "Pk", "Tm", "Player", "College", "Yrs", "G", "PTS"]
    draft_top = [("", 6), ("Totals", 2)]
    draft = [["1", "1", "GUL", "Ari Round", "Bay", "5", "300", "4000"], ["", "", "", "", "", "", "", ""],
             ["2", "2", "OWL", "Bo Q", "", "3", "100", "900"]]
    draft_html = table("stats", draft_head, draft, top=draft_top).replace(
        "<tr><td></td><td></td>", "<tr class='thead'><th colspan='8'>Round 2</th></tr><tr><td></td><td></td>")
    rate_head = ["Rk", "Team", "W", "MOV"]
    ratings = [["1", "Harbor Gulls", "50", "5.1"], ["2", "Owl Town", "40", ""], ["3", "Nowhere", "30", "1.0"]]
    sched_head = ["Date", "Start (ET)", "Visitor/Neutral", "PTS", "Home/Neutral", "PTS"]
    october = [["Tue, Oct 22, 2024", "7:30p", "Owls", "100", "Gulls", "101"]]
    april = [["Mon, Apr 14, 2025", "7:30p", "Gulls", "99", "Owls", "98"], ["Playoffs", "", "", "", "", ""],
             ["Sat, Apr 19, 2025", "8:00p", "Owls", "90", "Gulls", "x"]]
    raw = raw_of(spark, [
        (1, "game_log", "https://s.test/c1/players/v/valear01/gamelog/2025",
         table("pgl_basic", log_head, logs, thead_rows=(1,)), None, 2025, None),
        (2, "splits", "https://s.test/c1/players/v/valear01/splits/2025", table("splits", split_head, splits, top=split_top), None, 2025, None),
        (3, "draft", "https://s.test/c1/draft/2024.html", draft_html, None, 2024, None),
        (4, "ratings", "https://s.test/c1/leagues/2025_ratings.html", table("ratings", rate_head, ratings), None, 2025, None),
        (5, "schedule", "https://s.test/c1/leagues/2025_games-october.html", table("schedule", sched_head, october), None, 2025, None),
        (6, "schedule", "https://s.test/c1/leagues/2025_games-april.html", table("schedule", sched_head, april), None, 2025, None),
    ])
    got = sorted((r.seq, r.date, r.home_away, r.result, r.stat, r.value) for r in E.game_logs(raw).collect())
    assert got == [(1, dt.date(2024, 10, 22), "AWAY", "W (+3)", "PTS", "20"),
                   (3, dt.date(2024, 10, 24), "HOME", "L (-2)", "PTS", None)]

    got = sorted((r.split, r.value_label, r.pos, r.stat, r.value) for r in E.player_splits(raw, "PER_GAME").collect())
    assert got == [("Place", "Home", 5, "MP", "30:00"), ("Place", "Home", 6, "PTS", "20.0"),
                   ("Place", "Road", 5, "MP", "20:00"), ("Place", "Road", 6, "PTS", "10.0")]

    got = sorted((r.player, r.stat, r.value) for r in E.draft_class(raw).filter(F.col("stat").isin("PICK", "TOTALS_PTS", "COLLEGE")).collect())
    assert got == [("Ari Round", "COLLEGE", "Bay"), ("Ari Round", "PICK", "1"), ("Ari Round", "TOTALS_PTS", "4000"),
                   ("Bo Q", "COLLEGE", None), ("Bo Q", "PICK", "2"), ("Bo Q", "TOTALS_PTS", "900")]

    codes = spark.createDataFrame([("HARBOR GULLS", "GUL"), ("OWL TOWN", "OWL")], "name string, code string")
    rated, unknown = E.team_ratings(raw, codes)
    assert sorted((r.team, r.season_label, r.stat, r.value) for r in rated.collect()) == [
        ("GUL", "2024-25", "MOV", "5.1"), ("GUL", "2024-25", "TEAM", "Harbor Gulls"), ("GUL", "2024-25", "W", "50")]
    assert [r.team_name for r in unknown.collect()] == ["NOWHERE"]

    regular = sorted(tuple(r) for r in E.season_schedule(raw).collect())
    assert regular == [(2025, dt.date(2024, 10, 22), "Owls", 100, "Gulls", 101),
                       (2025, dt.date(2025, 4, 14), "Gulls", 99, "Owls", 98)]
    playoffs = [tuple(r) for r in E.season_schedule(raw, playoffs=True).collect()]
    assert playoffs == [(2025, dt.date(2025, 4, 19), "Owls", 90, "Gulls", None)]


def test_player_pages_and_shot_markers_round_trip(spark):
    head = ["Season", "Age", "Tm", "PTS"]
    seasons = [["2023-24", "23", "GUL", "10.0"], ["2024-25", "24", "OWL", "12.5"], ["Career", "", "", "11.2"],
               ["", "", "", ""], ["2 Yrs", "", "GUL", "10.0"], ["1 Yr", "", "OWL", "12.5"]]
    player = "<h1><span>Ari Valé</span> <span>x</span></h1>" + table("per_game", head, seasons)
    shots = [(50, 240, "1st quarter, 11:47.0 remaining<br>Ari Valé made 2-pointer from 3 ft<br>Gulls lead 2-0"),
             (-5, 29, "4th quarter, 0:01.2 remaining<br>Bo O'Neil missed 3-pointer from 27 ft"),
             (100, 499, "1st overtime, 1:00.0 remaining<br>Cy made 2-pointer from 5 ft")]
    divs = "".join(f"<div style='top:{t}px;left:{l}px;' tip=\"{H.escape(tip)}\">x</div>" for t, l, tip in shots)
    chart = f"<div id='shots-GUL'><img src='c.png'>{divs}<div style='top:1px;left:1px;'>no tip</div></div>"
    raw = raw_of(spark, [
        (1, "player", "https://s.test/c1/players/v/valear01.html", player, None, None, None),
        (2, "player", "https://s.test/c1/players/q/qqqq01.html", "<h1><span>Nobody</span></h1>", None, None, None),
        (3, "shot_chart", "https://s.test/c1/boxscores/shot-chart/1.html", chart, "GUL", 2025, dt.date(2025, 1, 2)),
    ])
    rows, missing = E.player_stats(raw)
    got = sorted((r.name, r.seq, r.stat, r.value) for r in rows.filter("stat in ('Season', 'PTS')").collect())
    assert got == [("Ari Valé", 1, "PTS", "10.0"), ("Ari Valé", 1, "Season", "2023-24"),
                   ("Ari Valé", 2, "PTS", "12.5"), ("Ari Valé", 2, "Season", "2024-25")]
    career, _ = E.player_stats(raw, career=True)
    got = sorted((r.seq, r.value) for r in career.filter("stat = 'Season'").collect())
    assert got == [(5, "2 Yrs"), (6, "1 Yr")]
    assert [r.page_id for r in missing.collect()] == [2]

    got = [tuple(r)[1:] for r in E.shot_charts(raw).orderBy("seq").collect()]
    def feet(px, scale_px, scale_ft):
        return str(px / scale_px * scale_ft)[:4] + " ft"

    assert got == [
        (1, "GUL", feet(240, 500, 50), feet(50, 472, 47), 1, "11:47.0", "Ari Valé", "MAKE", 2, "3 ft"),
        (2, "GUL", feet(29, 500, 50), feet(-5, 472, 47), 4, "0:01.2", "Bo O'Neil", "MISS", 3, "27 ft"),
        (3, "GUL", feet(499, 500, 50), feet(100, 472, 47), None, None, None, None, None, None),
    ]

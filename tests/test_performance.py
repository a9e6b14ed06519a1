"""Ratings and clutch shooting against plain computations, on games made up for the tests."""

import json
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from courtflow.operators.linear import balance_links
from courtflow.plans import performance as PF

CODES = [(f"Team{i}", f"T{i:02d}") for i in range(40)]


def feed(spark, games):
    """Schedule documents with one game each: (home, away, day, home score, away score)."""
    rows = []
    for i, (home, away, day, a, b) in enumerate(games):
        game = {"gameDateEst": f"{day}T00:00:00Z", "homeTeam": {"teamName": home, "score": a}, "awayTeam": {"teamName": away, "score": b}}
        payload = json.dumps({"leagueSchedule": {"gameDates": [{"games": [game]}]}})
        rows.append((i, datetime(2020, 1, 1) + timedelta(minutes=i), payload))
    return spark.createDataFrame(rows, "doc_id long, fetched_at timestamp, payload string")


def dense_ratings(games):
    """{(season, team): (games, mov, sos, srs)} by a dense solver."""
    out = {}
    seasons = {}
    for home, away, day, a, b in games:
        seasons.setdefault(day.year + (day.month >= 9), []).append((home, away, a - b))
    for season, played in seasons.items():
        teams = sorted({t for g in played for t in g[:2]})
        at = {t: i for i, t in enumerate(teams)}
        pull, load = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        for home, away, margin in played:
            i, j = at[home], at[away]
            pull[[i, j], [i, j]] += 1
            pull[[i, j], [j, i]] -= 1
            load[i] += margin
            load[j] -= margin
        srs = np.linalg.pinv(pull) @ load
        for t, i in at.items():
            mov = load[i] / pull[i, i]
            out[season, t] = (int(pull[i, i]), mov, srs[i] - mov, srs[i])
    return out


def test_ratings_equal_a_dense_solver(spark):
    r = random.Random(3)
    names = [n for n, _ in CODES]
    games, used = [], set()

    def play(home, away, year):
        day = date(year, 10, 1) + timedelta(days=r.randrange(150))
        if home != away and (home, away, day) not in used:
            used.add((home, away, day))
            a, b = r.sample(range(80, 140), 2)
            games.append((home, away, day, a, b))

    for _ in range(150):  # two halves of a league
        play(*r.sample(names[:12], 2), 2018)
        play(*r.sample(names[12:24], 2), 2018)
    play(names[0], names[12], 2018)  # linked by one game
    for a, b in zip(names[25:], names[26:]):  # a chain, apart from the others
        play(a, b, 2018)
    for _ in range(40):
        play(*r.sample(names[:30], 2), 2019)
    day = date(2018, 11, 1)
    odd = [(names[0], names[1], day, 90, 90), (names[0], names[2], day, None, 90), (names[0], names[3], day, "x", 90), (names[0], names[4], day, 90.5, 80), ("Nobody", names[1], day, 90, 80), (names[5], names[5], day, 90, 80)]
    codes = spark.createDataFrame(CODES, "name string, code string")
    rows = PF.team_strength(feed(spark, games + odd), codes).collect()
    want = {(s, dict(CODES)[t]): v for (s, t), v in dense_ratings(games).items()}
    assert {(x.season, x.team): x.games for x in rows} == {k: v[0] for k, v in want.items()}
    for x in rows:
        assert (x.mov, x.sos, x.srs) == pytest.approx(want[x.season, x.team][1:], abs=1e-3)
    assert PF.team_strength(feed(spark, games).limit(0), codes).count() == 0


def test_long_chain_converges(spark):
    n = 60
    links = [(1, i, j, 1) for i in range(n) for j in (i - 1, i + 1) if 0 <= j < n]
    loads = [(1, i, 1.0 if i == 0 else -1.0 if i == n - 1 else 0.0) for i in range(n)]
    found = balance_links(
        spark.createDataFrame(links, "grp int, node int, other int, n int"), spark.createDataFrame(loads, "grp int, node int, load double")
    )
    assert {r.node: round(r.value, 3) for r in found.collect()} == {i: (n - 1) / 2 - i for i in range(n)}


def page(kind, team, day, order, html):
    return (order, kind, f"https://x.test/a/{kind}/{order}", 200, datetime(2020, 1, 1), html, team, 2019, day, order)


RAW = "page_id long, kind string, url string, status int, fetched_at timestamp, html string, team string, season int, game_date date, src_ord long"


def plain_clutch(shots, plays, minutes, margin):
    """Counts per player by looking through all plays for every shot."""
    tenths = lambda c: int(c.split(":")[0]) * 600 + round(float(c.split(":")[1]) * 10) if ":" in c else None
    out = {}
    for team, player, quarter, clock, made, value in shots:
        score, left = (0, 0), tenths(clock)
        for period, play_clock, home, away in plays:
            at = tenths(play_clock)
            if at is not None and left is not None and (period < quarter or period == quarter and at > left):
                score = home, away
        clutch = quarter == 4 and left is not None and left <= minutes * 600 and abs(score[0] - score[1]) <= margin
        counts = out.setdefault((2019, team, player), [0, 0, 0, 0, 0])
        if clutch:
            counts[0] += 1
            counts[1] += made
            counts[2] += value * made
        else:
            counts[3] += 1
            counts[4] += made
    return out


def test_clutch_shots_equal_a_plain_loop(spark):
    r = random.Random(5)
    clock = lambda: r.choice([f"{r.randrange(12)}:{r.randrange(60):02d}.{r.randrange(10)}", "5:00.0", "3:00.0", "late"])
    days = [date(2018, 11, 1) + timedelta(days=i) for i in range(8)]
    want, pages = {}, []
    for i, day in enumerate(days):
        shots = [(r.choice(["T00", "T01"]), f"P{r.randrange(4)}", r.randrange(3, 5), clock(), r.random() < 0.5, r.choice([2, 3])) for _ in range(80)]
        plays = sorted(((r.randrange(1, 7), clock(), r.randrange(12), r.randrange(12)) for _ in range(60)), key=lambda p: p[0])
        markers = {t: "".join(
            f'<div style="top:10px;left:20px;" tip="{q}th quarter, {c} remaining&lt;br&gt;{p} {"made" if m else "missed"} {v}-pointer from 9 ft">x</div>'
            for team, p, q, c, m, v in shots if team == t) for t in ("T00", "T01")}
        chart = "".join(f'<div id="shots-{t}">{m}</div>' for t, m in markers.items())
        rows, last = [], 1
        for period, c, home, away in plays:
            if period != last:
                rows.append(f"<tr><td>{f'{period}th Q' if period == 4 else {2: '2nd Q', 3: '3rd Q'}.get(period, f'{period - 4}OT')}</td></tr>")
                last = period
            rows.append(f"<tr><td>{c}</td><td>does</td><td></td><td>{home}-{away}</td><td></td><td></td></tr>")
        pages.append(page("shot_chart", "T00", day, 2 * i, chart))
        if i != 7:  # the last game has no plays
            pages.append(page("pbp", "T00", day, 2 * i + 1, f'<table id="pbp">{"".join(rows)}</table>'))
            for key, counts in plain_clutch(shots, plays, 5, 5).items():
                want[key] = [a + b for a, b in zip(want.get(key, [0] * 5), counts)]
    games = feed(spark, [("Team0", "Team1", day, 1, 2) for day in days])
    found = PF.clutch_shooting(games, spark.createDataFrame(CODES, "name string, code string"), spark.createDataFrame(pages, RAW))
    assert {tuple(x[:3]): list(x[3:]) for x in found.collect()} == want
    assert sum(v[0] for v in want.values()) > 20


def marker(left, top, made, value, player):
    tip = f'1st quarter, 9:00.0 remaining&lt;br&gt;{player} {"made" if made else "missed"} {value}-pointer from 9 ft'
    return f'<div style="top:{top}px;left:{left}px;" tip="{tip}">x</div>'


def test_shot_making_equals_comparing_all_shots(spark):
    r = random.Random(7)
    days = [date(2018, 11, 1), date(2018, 11, 2), date(2019, 10, 1)]
    shots, pages = [], []
    for i, day in enumerate(days):
        chart = ""
        for team in ("T00", "T01"):
            # Ten pixels are a foot, so many pairs of shots lie exactly two feet apart.
            own = [(r.randrange(0, 120, 5), r.randrange(0, 120, 5), r.random() < 0.4, r.choice([2, 3]), f"P{r.randrange(3)}") for _ in range(60)]
            own += own[:5] + [(490, 460, False, 3, "Far")]
            shots += [(day.year + (day.month >= 9), team, *s) for s in own]
            chart += f'<div id="shots-{team}">{"".join(marker(*s) for s in own)}</div>'
        pages.append(page("shot_chart", "T00", day, i, chart))
    want = {}
    for season, team, left, top, made, value, player in shots:
        near = [s[4] for s in shots if s[0] == season and s[5] == value and abs(s[2] - left) <= 20 and abs(s[3] - top) <= 20]
        sums = want.setdefault((season, team, player), [0, 0, 0.0])
        sums[0] += 1
        sums[1] += value * made
        sums[2] += value * sum(near) / len(near)
    codes = spark.createDataFrame(CODES, "name string, code string")
    raw = spark.createDataFrame(pages, RAW)
    games = feed(spark, [("Team0", "Team1", day, 1, 2) for day in days])
    found = {tuple(x[:3]): x for x in PF.shot_making(games, codes, raw).collect()}
    assert found.keys() == want.keys()
    for key, (attempts, points, expected) in want.items():
        x = found[key]
        assert (x.attempts, x.points) == (attempts, points)
        assert x.expected_points == pytest.approx(expected)
        assert x.points_ratio == (pytest.approx(points / expected) if expected else None)
    assert found[2019, "T00", "Far"].points_ratio is None
    assert PF.shot_making(games, codes, raw.limit(0)).count() == 0


def test_standings_equal_a_plain_count(spark):
    r = random.Random(9)
    games, used = [], set()
    for _ in range(120):
        home, away = r.sample(range(8), 2)
        day = date(r.choice([2018, 2019]), 11, 1) + timedelta(days=r.randrange(25))
        if (home, away, day) not in used:
            used.add((home, away, day))
            games.append((home, away, day, *r.sample(range(80, 130), 2)))
    games.append((6, 7, date(2018, 12, 30), 100, 99))
    odd = [("Team0", "Team1", date(2018, 10, 1), 90, 90), ("Team0", "Nobody", date(2018, 10, 2), 90, 80)]
    lines = [(0, "Team0;T00;East;A"), (1, "Again;T00;West;A")] + [(i + 1, f"Team{i};T{i:02d};{'East' if i % 2 else 'West'};A") for i in range(1, 6)]
    conference = {0: "East", **{i: "East" if i % 2 else "West" for i in range(1, 6)}}
    want = {}
    for season in (2019, 2020):
        played = [g for g in games if g[2].year + 1 == season]
        teams = {t for g in played for t in g[:2]}
        for day in {g[2] for g in played}:
            record = {}
            for t in teams:
                points = [(a, b) if h == t else (b, a) for h, w, d, a, b in played if d <= day and t in (h, w)]
                record[t] = sum(a > b for a, b in points), sum(a < b for a, b in points), points
            for t, (w, l, points) in record.items():
                best = max(x[0] - x[1] for o, x in record.items() if conference.get(o) == conference.get(t))
                means = [sum(p[i] for p in points) / len(points) if points else None for i in (0, 1)]
                want[season, day, f"T{t:02d}"] = (conference.get(t), w, l, w / (w + l) if points else None, (best - w + l) / 2, *means)
    rows = feed(spark, [(f"Team{h}", f"Team{a}", *rest) for h, a, *rest in games] + odd)
    codes = spark.createDataFrame(CODES, "name string, code string")
    table = spark.createDataFrame(lines, "line_no long, line string")
    found = PF.standings_by_date(rows, codes, table).collect()
    assert len(found) == len(want)
    for x in found:
        assert x.league is None
        assert (x.conference, x.w, x.l, x.wl_pct, x.gb, x.ps_g, x.pa_g) == pytest.approx(want[x.season, x.date, x.team])
    assert PF.standings_by_date(rows, codes, table, game_types=("Playoffs",)).count() == 0

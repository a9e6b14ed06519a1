"""Streaming jobs equal their batch counterparts, whatever the split, order or restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtflow.plans import extract as E
from courtflow.plans import staging as S
from courtflow.session import read_table
from courtflow.sources.store import TableStore
from courtflow.streaming import pages as SP


def split_into_files(df, folder, parts, order_col, descending=False):
    """Writes ``df`` as ``parts`` Parquet files, one per slice of ``order_col``."""
    os.makedirs(folder, exist_ok=True)
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b:03d}"))
    return [os.path.join(folder, f"part{b:03d}") for b in range(1, parts + 1)]


def land(parts, target):
    """Moves written slices into one folder the stream reads, as new files."""
    os.makedirs(target, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, os.path.basename(p) + "-" + f))


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_shot_staging_stream_equals_batch_with_restart(spark, small, scratch):
    feed, codes, raw = (read_table(spark, small, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    parts = split_into_files(raw, os.path.join(scratch, "slices"), 4, "src_ord", descending=True)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "stream")
    land(parts[:2], landing)
    SP.run_shot_staging(spark, feed, codes, small, root, max_files=1, raw_path=landing)
    land(parts[2:], landing)
    got = SP.run_shot_staging(spark, feed, codes, small, root, max_files=1, raw_path=landing)
    want = S.stage_shots(feed, codes, raw).rows
    cols = [c for c in got.columns]
    assert rows(got, cols) == rows(want, cols)


def test_staged_shots_are_right_after_every_batch(spark, small, scratch):
    feed, codes, raw = (read_table(spark, small, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    games = S.scheduled_games(feed, codes).select("home_team", "away_team", "date")
    store = TableStore(spark, os.path.join(scratch, "state"))
    charts = raw.filter("kind = 'shot_chart'")
    # The only chart of a month is replaced by one without markers, made up for the test.
    first = S.stage_shots(feed, codes, raw).rows.select("home_team", "date").orderBy("date", "home_team").first()
    alone = charts.filter((F.col("team") == first.home_team) & (F.col("game_date") == first.date))
    emptied = alone.limit(1).withColumns({
        "src_ord": F.lit(10**12), "page_id": F.lit(10**12), "status": F.lit(200).cast(raw.schema["status"].dataType),
        "html": F.lit("<html><body></body></html>"),
    })
    others = charts.filter(SP.month_of("game_date") != first.date.year * 100 + first.date.month)
    SP.load_games(store, games.filter(F.dayofmonth("date") > 9))
    landed = None
    for batch in (alone, others.filter("src_ord % 2 = 0"), emptied, others.filter("src_ord % 2 = 1")):
        SP.stage_chart_pages(store, batch)
        landed = batch if landed is None else landed.unionByName(batch)
        got = SP.staged_shots(store)
        known = games.filter(F.dayofmonth("date") > 9) if store.version(SP.STAGED_GAMES) == 1 else games
        want = S.stage_shots(feed, codes, landed, S.scheduled_games(feed, codes).join(known, known.columns, "left_semi")).rows
        assert rows(got, got.columns) == rows(want, got.columns)
        if store.version(SP.STAGED_GAMES) == 1:  # charts that waited for the rest of the schedule are staged now
            SP.load_games(store, games)
            want = S.stage_shots(feed, codes, landed).rows
            assert rows(SP.staged_shots(store), got.columns) == rows(want, got.columns)
    assert SP.staged_shots(store).count() > 0


def test_injury_history_equals_batch(spark, small, scratch):
    raw, codes = read_table(spark, small, "raw_pages"), read_table(spark, small, "team_codes")
    parts = split_into_files(raw, os.path.join(scratch, "slices"), 3, "page_id")
    landing = os.path.join(scratch, "landing")
    land(parts, landing)
    got = SP.run_injury_history(spark, small, codes, os.path.join(scratch, "stream"), max_files=1,
                                raw_path=landing)
    snaps = raw.filter((F.col("kind") == "injuries") & (F.col("status") == 200) & F.col("html").isNotNull())
    good, _ = E.injury_rows(snaps, codes, keep=("page_id", "fetched_at"))
    want = good.groupBy(*SP.INJURY_KEY).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.countDistinct("page_id").alias("snapshots"))
    cols = SP.INJURY_KEY + ["first_seen", "last_seen", "snapshots"]
    assert rows(got, cols) == rows(want, cols)
    assert got.count() > 0


def test_replayed_batches_change_nothing(spark, small, scratch):
    feed, codes, raw = (read_table(spark, small, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    charts, injuries = os.path.join(scratch, "charts"), os.path.join(scratch, "injuries")
    for _ in range(2):
        SP.append_chart_pages(charts, raw)
        SP.append_injury_snapshots(injuries, raw, codes)
    staged = SP.staged_from_state(spark.read.parquet(charts), S.scheduled_games(feed, codes))
    want = S.stage_shots(feed, codes, raw).rows
    cols = staged.columns
    assert rows(staged, cols) == rows(want, cols)
    once = os.path.join(scratch, "once")
    SP.append_injury_snapshots(once, raw, codes)
    cols = SP.INJURY_KEY + ["first_seen", "last_seen", "snapshots"]
    assert rows(SP.injury_history(spark.read.parquet(injuries)), cols) == rows(
        SP.injury_history(spark.read.parquet(once)), cols)


def test_newer_chart_without_markers_replaces_an_older_one(spark, small, scratch):
    feed, codes, raw = (read_table(spark, small, n) for n in ("schedule_feed", "team_codes", "raw_pages"))
    games = S.scheduled_games(feed, codes)
    charts = os.path.join(scratch, "charts")
    first = S.stage_shots(feed, codes, raw).rows.select("home_team", "date").orderBy("date", "home_team").first()
    # The newest landing of this game's chart is emptied for the test.
    of_game = (F.col("kind") == "shot_chart") & (F.col("team") == first.home_team) & (F.col("game_date") == first.date)
    later = raw.filter(of_game).limit(1).withColumns(
        {"src_ord": F.lit(10**12), "page_id": F.lit(10**12), "status": F.lit(200).cast(raw.schema["status"].dataType),
         "html": F.lit("<html><body></body></html>")}
    )
    SP.append_chart_pages(charts, later)
    SP.append_chart_pages(charts, raw)
    staged = SP.staged_from_state(spark.read.parquet(charts), games)
    want = S.stage_shots(feed, codes, raw.unionByName(later)).rows
    assert rows(staged, staged.columns) == rows(want, staged.columns)
    assert staged.filter((F.col("home_team") == first.home_team) & (F.col("date") == first.date)).isEmpty()

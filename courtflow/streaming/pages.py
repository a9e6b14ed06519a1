"""Streaming jobs over landed pages: shot staging and injury history.

``raw_pages`` is read with Structured Streaming's file source; each
micro-batch parses only its own landings and appends the result to a state
folder with ``foreachBatch``.  Reading the state resolves it: the newest
landing of each game wins, and an injury entry's sightings are aggregated by
snapshot.  Staged shots are stored by month, and every batch replaces the months
of the games it brought, so the stored table is right after each batch.  Both are
idempotent (a batch replayed after a restart appends rows that change
nothing), the checkpoint keeps the source offsets so a restarted stream
resumes where it stopped, and results do not depend on how landings are
split into batches or in which order they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import extract as E
from courtflow.plans import staging as S
from courtflow.sources import pages as P
from courtflow.sources.store import TableStore

CHART_STATE = "shot_chart_pages"
STAGED_SHOTS = "stgshotchart"
STAGED_GAMES = "scheduled_games"
INCOMING_GAMES = "incoming_games"
INJURY_STATE = "injury_sightings"
INJURY_KEY = ["player", "team", "date", "status", "injury", "description"]


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, or one file in it).

    A folder is read as it grows; a single file is read through its folder
    with a file-name filter, since the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- shots
CHART_SCHEMA = (
    "home_code string, game_date date, page_ord bigint, seq int, playerteam string, x string, y string, "
    "quarter int, time_remaining string, player string, make_miss string, value int, distance string, month int"
)
STAGED_SCHEMA = (
    "x string, y string, quarter int, time_remaining string, player string, make_miss string, value int, "
    "distance string, home_team string, away_team string, playerteam string, date date"
)


def month_of(day: str) -> Column:
    """A date's month as a number, such as 202410."""
    return F.year(day) * 100 + F.month(day)


def append_chart_pages(state_path: str, batch: DataFrame) -> None:
    """Appends the parsed markers of the batch's usable shot-chart landings.

    Each landing also leaves a row of its own (``seq`` 0, no shot), so that a
    newer chart without markers replaces an older one too.
    """
    pages = batch.filter((F.col("kind") == "shot_chart") & P.is_usable() & F.col("team").isNotNull()
                         & F.col("game_date").isNotNull()).withColumnRenamed("team", "home_code")
    markers = S.shot_markers(pages, keep=("page_id", "home_code", "game_date", "src_ord")).select(
        "home_code", "game_date", F.col("src_ord").alias("page_ord"), "seq",
        F.col("team").alias("playerteam"), *S.SHOT_COLUMNS,
    )
    landings = pages.select("home_code", "game_date", F.col("src_ord").alias("page_ord"), F.lit(0).alias("seq"))
    both = markers.unionByName(landings, allowMissingColumns=True).withColumn("month", month_of("game_date"))
    both.write.mode("append").parquet(state_path, partitionBy="month")


def current_charts(state: DataFrame) -> DataFrame:
    """Rows of the newest landing of each game (replayed rows removed)."""
    win = state.groupBy("home_code", "game_date").agg(F.max("page_ord").alias("page_ord"))
    newest = state.join(win, ["home_code", "game_date", "page_ord"], "left_semi")
    return newest.dropDuplicates(["page_ord", "seq"])


def staged_from_state(state: DataFrame, games: DataFrame) -> DataFrame:
    """Staged shots of the scheduled games from the chart state."""
    st = current_charts(state)
    g = games.select("home_team", "away_team", "date")
    j = g.join(st, (g["home_team"] == st["home_code"]) & (g["date"] == st["game_date"]))
    j = j.filter(((F.col("playerteam") == F.col("home_team")) | (F.col("playerteam") == F.col("away_team")))
                 & F.col("quarter").isNotNull())
    return j.select(*S.SHOT_COLUMNS, "home_team", "away_team", "playerteam", "date")


def restage_months(store: TableStore, changed: DataFrame, games: DataFrame) -> None:
    """Replaces the staged shots of every month in ``changed`` (month) by those the chart state now gives."""
    months = [r.month for r in changed.filter("month IS NOT NULL").distinct().collect()]
    if not months:
        return
    state = _read_state(store.spark, f"{store.root}/{CHART_STATE}", CHART_SCHEMA).filter(F.col("month").isin(months))
    shots = staged_from_state(state, games).withColumn("month", month_of("date"))
    # A month whose shots have all been withdrawn needs a row too, or its old shots would stay.
    marks = store.spark.createDataFrame([(m,) for m in months], "month int")
    store.write(STAGED_SHOTS, shots.unionByName(marks, allowMissingColumns=True).hint("rebalance", "month"), parts="month")


def stage_chart_pages(store: TableStore, batch: DataFrame) -> None:
    """Takes in a batch of landed pages and brings the staged shots of its games up to date."""
    append_chart_pages(f"{store.root}/{CHART_STATE}", batch)
    months = batch.filter("kind = 'shot_chart'").select(month_of("game_date").alias("month"))
    restage_months(store, months, store.read(STAGED_GAMES))


def load_games(store: TableStore, games: DataFrame) -> None:
    """Takes in a new schedule; charts that waited for their game are staged, those of dropped games withdrawn."""
    store.write(INCOMING_GAMES, games)
    now = store.read(INCOMING_GAMES)
    if store.exists(STAGED_SHOTS):
        before = store.read(STAGED_GAMES)
        changed = now.exceptAll(before).union(before.exceptAll(now))
        restage_months(store, changed.select(month_of("date").alias("month")), now)
    # Last, so that a load that was cut short finds the same changes again.
    store.write(STAGED_GAMES, now)


def staged_shots(store: TableStore) -> DataFrame:
    """The staged shots as they stand."""
    return store.read_parts(STAGED_SHOTS, STAGED_SCHEMA).filter("home_team IS NOT NULL")


def run_shot_staging(spark: SparkSession, feed: DataFrame, codes: DataFrame, base: str, root: str,
                     max_files: int | None = None, raw_path: str | None = None) -> DataFrame:
    """Stages shots as chart pages land; returns the staged table after the run.

    The schedule is read at the start of each run, so pages of games scheduled
    later are staged by the next run.
    """
    store = TableStore(spark, f"{root}/state")
    raw_path = raw_path or f"{base}/raw_pages.parquet"
    schema = spark.read.parquet(raw_path).schema
    load_games(store, S.scheduled_games(feed, codes).select("home_team", "away_team", "date"))

    def each(batch: DataFrame, batch_id: int) -> None:
        stage_chart_pages(store, batch)

    _run(file_stream(spark, raw_path, schema, max_files), each, f"{root}/checkpoint")
    return staged_shots(store)


def _read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------- injuries
INJURY_SCHEMA = (
    "player string, team string, date date, status string, injury string, description string, "
    "snapshot bigint, fetched_at timestamp"
)


def append_injury_snapshots(state_path: str, batch: DataFrame, codes: DataFrame) -> None:
    """Appends the (entry, snapshot) sightings of the batch's report landings."""
    pages = batch.filter((F.col("kind") == "injuries") & P.is_usable())
    rows, _ = E.injury_rows(pages, codes, keep=("page_id", "fetched_at"))
    seen = rows.select(*INJURY_KEY, F.col("page_id").alias("snapshot"), "fetched_at").distinct()
    seen.write.mode("append").parquet(state_path)


def injury_history(sightings: DataFrame) -> DataFrame:
    """One row per distinct entry with first/last sighting and snapshot count.

    Sightings repeated by a replayed batch leave all three unchanged.
    """
    return sightings.groupBy(*INJURY_KEY).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("snapshot").cast("long").alias("snapshots"),
    )


def run_injury_history(spark: SparkSession, base: str, codes: DataFrame, root: str,
                       max_files: int | None = None, raw_path: str | None = None) -> DataFrame:
    """Keeps the injury history as report landings stream in."""
    state_path = f"{root}/state/{INJURY_STATE}"
    raw_path = raw_path or f"{base}/raw_pages.parquet"
    schema = spark.read.parquet(raw_path).schema

    def each(batch: DataFrame, batch_id: int) -> None:
        append_injury_snapshots(state_path, batch, codes)

    _run(file_stream(spark, raw_path, schema, max_files), each, f"{root}/checkpoint")
    return injury_history(_read_state(spark, state_path, INJURY_SCHEMA))

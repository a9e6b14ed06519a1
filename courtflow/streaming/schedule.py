"""Streaming upsert of schedule documents into the match dimension.

Documents arrive in any order and any batch split.  Exhibition entries are
dropped on arrival; the state keeps, per game entry key (home name, away
name, date text), the entry of the latest document by (fetched_at, doc_id);
an older document arriving late loses to it.  After each batch the match dimension is upserted from the winning
entries, so ids of known games never change and venues follow the newest
document.  Merges are idempotent, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators.merge import first_per_key
from courtflow.plans import staging as S
from courtflow.plans import warehouse as W
from courtflow.sources.store import TableStore
from courtflow.streaming.pages import file_stream

ENTRY_STATE = "schedule_entries"
REJECTS = "schedule_rejects"
ENTRY_KEY = ["home_name", "away_name", "game_date_est"]


def _ranked(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "_rank",
        F.struct(
            (-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("a"),
            (-F.col("doc_id")).alias("b"),
            F.col("date_pos").alias("c"),
            F.col("game_pos").alias("d"),
        ),
    )


def merge_documents(store: TableStore, batch: DataFrame, codes: DataFrame) -> None:
    """Folds one batch of documents into the entry state and the dimension."""
    entries, bad = S.schedule_entries(batch)
    fresh = _ranked(entries.filter(~S.is_exhibition()))
    old = store.read(ENTRY_STATE) if store.exists(ENTRY_STATE) else None
    both = fresh if old is None else old.unionByName(fresh)
    state = first_per_key(both, ENTRY_KEY, "_rank")
    store.write(ENTRY_STATE, state)
    rejects = bad if not store.exists(REJECTS) else store.read(REJECTS).unionByName(bad).distinct()
    store.write(REJECTS, rejects)
    upsert_dimension(store, codes)


def staged_entries(state: DataFrame, codes: DataFrame) -> DataFrame:
    """Winning entries through the staging rules (game type, codes, dates)."""
    kept = state
    game_type = (
        F.when(F.col("label_kind") == "null", F.lit(None).cast("string"))
        .when((F.col("label_kind") == "absent") | (F.col("label") == ""), F.lit("Regular Season"))
        .otherwise(F.col("label"))
    )
    home = codes.select(F.col("name").alias("home_name"), F.col("code").alias("home_team"))
    away = codes.select(F.col("name").alias("away_name"), F.col("code").alias("away_team"))
    return kept.join(home, "home_name", "left").join(away, "away_name", "left").select(
        "home_team", "away_team", C.parse_iso_day("game_date_est").alias("date"), "arena", "city", "state",
        game_type.alias("game_type"), "_rank",
    )


def upsert_dimension(store: TableStore, codes: DataFrame) -> None:
    """Upserts dimmatch from the current winners.

    When two feed names map to one game key, the entry of the newest
    document wins, so the stream never stalls on a repeated key.
    """
    staged = staged_entries(store.read(ENTRY_STATE), codes).withColumnRenamed("_rank", "src_ord")
    clean = W.clean_schedule(staged).withColumnRenamed("src_ord", "_rank")
    keys = ["hometeam", "awayteam", "gamedate"]
    batch = first_per_key(clean, keys, "_rank").drop("_rank")
    # New games are numbered in key order.
    batch = batch.withColumn("src_ord", F.struct("gamedate", "hometeam", "awayteam"))
    target = store.read("dimmatch", W.STAR_SCHEMAS["dimmatch"])
    res = W.dim_match(target, batch)
    store.write("dimmatch", res.table)


def run_schedule_upsert(spark: SparkSession, base: str, codes: DataFrame, root: str,
                        max_files: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Streams the feed into the match dimension; returns it after the run."""
    store = TableStore(spark, f"{root}/state")
    path = feed_path or f"{base}/schedule_feed.parquet"
    schema = spark.read.parquet(path).schema

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_documents(store, batch, codes)

    q = (
        file_stream(spark, path, schema, max_files).writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return store.read("dimmatch", W.STAR_SCHEMAS["dimmatch"])

"""Reports over a loaded warehouse: rejects, zone summaries, audits, sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators.merge import null_safe_on
from courtflow.plans import staging as S
from courtflow.plans import warehouse as W
from courtflow.plans.extract import quarantine_failures


def shot_rejects(wh: W.Warehouse) -> DataFrame:
    """Clean shots that cannot become facts, with the first missing key."""
    resolved = W.resolve_shots(
        wh.store.read("transformshotchart"), wh.table("dimmatch"), wh.table("dimplayer"),
        wh.table("dimteam"), wh.table("dimtime"), wh.table("dimshotzone"),
    )
    return resolved.filter(F.col("reason").isNotNull()).select(
        "shotid", "date", "hometeam", "awayteam", "player", "playerteam", "reason"
    )


def shot_zone_summary(wh: W.Warehouse) -> DataFrame:
    """Attempts, makes and make rate for every zone, empty zones included."""
    facts = wh.table("fcshoot").groupBy("shotzoneid").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("makemiss")).alias("makes")
    )
    out = F.broadcast(wh.table("dimshotzone")).join(facts, "shotzoneid", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    makes = F.coalesce(F.col("makes"), F.lit(0)).cast("long")
    return out.select(
        "shotzone", attempts.alias("attempts"), makes.alias("makes"),
        F.when(attempts > 0, makes / attempts).alias("make_rate"),
    )


def player_zone_profile(wh: W.Warehouse) -> DataFrame:
    """Attempts, makes and points per player, season and zone.

    Facts are aggregated on their ids first (partial aggregation, map-side),
    and only the much smaller aggregate meets the dimensions.
    """
    f = wh.table("fcshoot")
    m = wh.table("dimmatch").select("matchid", C.season_of_date("gamedate").alias("season"))
    per = f.join(m, "matchid").groupBy("playerid", "season", "shotzoneid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("makemiss")).alias("makes"),
        F.sum(F.when(F.col("makemiss"), F.col("value")).otherwise(0)).alias("points"),
    )
    out = per.join(wh.table("dimplayer").select("playerid", "player"), "playerid").join(
        F.broadcast(wh.table("dimshotzone")), "shotzoneid"
    )
    return out.groupBy("player", "season", "shotzone").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("makes").cast("long").alias("makes"),
        F.sum("points").cast("long").alias("points"),
    )


def load_metrics(inputs: W.Inputs) -> DataFrame:
    """Rows read, removed and written by each staging job."""
    sched = S.stage_schedule(inputs.feed, inputs.codes, numbered=False)
    games = sched.rows.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    parts = [
        sched.metrics,
        S.stage_teams(inputs.lines).metrics,
        S.stage_rosters(inputs.raw, inputs.lines).metrics,
        S.stage_shots(inputs.feed, inputs.codes, inputs.raw, games=games).metrics,
    ]
    return reduce(DataFrame.unionByName, parts)


# Declared column widths, in characters.
WIDTH_RULES = {
    "transformschedule": {"hometeam": 3, "awayteam": 3, "gametype": 50, "arena": 255, "city": 255, "state": 255},
    "transformroster": {"number": 10, "position": 5, "height": 20, "nationality": 2, "team": 3,
                        "player": 255, "college": 255},
    "dimteam": {"teamabv": 3},
}
UNIQUE_RULES = {
    "dimteam": ["teamabv"],
    "dimmatch": ["hometeam", "awayteam", "gamedate"],
    "dimplayer": ["player"],
    "dimtime": ["quarter", "clock_tenths"],
    "dimshotzone": ["shotzone"],
    "fcshoot": W.FACT_KEY,
}
NOT_NULL = {"dimteam": ["teamabv"], "dimshotzone": ["shotzone"]}
FACT_REFERENCES = {
    "matchid": "dimmatch",
    "playerid": "dimplayer",
    "teamid": "dimteam",
    "matchtimeid": "dimtime",
    "shotzoneid": "dimshotzone",
}


def _rule_rows(df: DataFrame, rules: dict) -> DataFrame:
    """One aggregate pass per table, unpivoted to (rule, violations)."""
    row = df.agg(*[expr.alias(name) for name, expr in rules.items()])
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("violations"))
                            for n in rules])).alias("r")
    ).select("r.*")


def audit_constraints(wh: W.Warehouse) -> DataFrame:
    """Violations of the declared width, unique, reference and not-null rules."""
    read = wh.table
    parts = []
    for table, widths in WIDTH_RULES.items():
        df = wh.store.read(table) if table.startswith("transform") else read(table)
        parts.append(_rule_rows(df, {f"{table}.{c}:width": F.count_if(F.length(c) > n) for c, n in widths.items()}))
    for table, keys in UNIQUE_RULES.items():
        dup = read(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(dup.agg(
            F.lit(f"{table}.{','.join(keys)}:unique").alias("rule"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
        ))
    for table, columns in NOT_NULL.items():
        parts.append(_rule_rows(read(table), {f"{table}.{c}:not_null": F.count_if(F.col(c).isNull()) for c in columns}))
    facts = read("fcshoot")
    parts.append(_rule_rows(facts, {f"fcshoot.{c}:not_null": F.count_if(F.col(c).isNull()) for c in FACT_REFERENCES}))
    for col, dim in FACT_REFERENCES.items():
        ids = read(dim).select(col)
        orphans = facts.filter(F.col(col).isNotNull()).select(col).join(ids, col, "left_anti")
        parts.append(orphans.agg(
            F.lit(f"fcshoot.{col}:references").alias("rule"), F.count(F.lit(1)).cast("long").alias("violations")
        ))
    return reduce(DataFrame.unionByName, parts)


def store_run_reports(wh: W.Warehouse, inputs: W.Inputs, log: W.RunLog) -> None:
    """Stores what a whole refresh reports besides its tables.

    ``load_metrics`` and ``constraint_audit``, the unusable pages as
    ``quarantined_pages``, and what staging rejected as ``rejected_documents``,
    ``rejected_lines``, ``rejected_rosters`` and ``rejected_games``.
    """
    wh.store.write("load_metrics", reduce(DataFrame.unionByName, log.metrics))
    wh.store.write("quarantined_pages", quarantine_failures(inputs.raw))
    for name in ("documents", "lines", "rosters", "games"):
        wh.store.write(f"rejected_{name}", log.rejects[name])
    wh.store.write("constraint_audit", audit_constraints(wh))


def table_sizes(wh: W.Warehouse, names) -> DataFrame:
    """(table, rows) for stored tables, counted from their Parquet footers."""
    spark = wh.spark
    rows = [(n, wh.store.count(n)) for n in names]
    return spark.createDataFrame(rows, "table string, rows bigint")


def star_load_report(wh: W.Warehouse, log: W.RunLog, names=W.STAR_TABLES) -> DataFrame:
    """(table, inserted, updated, total) of one load of star tables."""
    spark = wh.spark
    rows = []
    for n in names:
        ins = log.inserted.get(n)
        upd = log.updated.get(n)
        rows.append((
            n,
            ins.count() if ins is not None else 0,
            upd.count() if upd is not None else 0,
            wh.store.count(n),
        ))
    return spark.createDataFrame(rows, "table string, inserted bigint, updated bigint, total bigint")


def incremental_match_load(spark: SparkSession, feed: DataFrame, codes: DataFrame, cutoff, root: str) -> DataFrame:
    """Match dimension loaded in two rounds split at publish time ``cutoff``.

    Round 1 loads documents published before the cutoff, round 2 all of
    them into round 1's dimension.  ``cutoff`` is a timestamp, or a one-row
    DataFrame holding it.
    """
    if isinstance(cutoff, DataFrame):
        cutoff = cutoff.first()[0]
    wh = W.Warehouse(spark, root)
    early = feed.filter(F.col("fetched_at") < F.lit(cutoff))
    r1 = W.dim_match(wh.table("dimmatch"), W.clean_schedule(S.stage_schedule(early, codes).rows))
    wh.store.write("dimmatch", r1.table)
    first = wh.table("dimmatch").select("hometeam", "awayteam", "gamedate").withColumn("in_first", F.lit(True))
    r2 = W.dim_match(wh.table("dimmatch"), W.clean_schedule(S.stage_schedule(feed, codes).rows))
    wh.store.write("dimmatch", r2.table)
    final = wh.table("dimmatch")
    t = first.alias("f")
    d = final.alias("d")
    j = d.join(t, null_safe_on(d, t, ["hometeam", "awayteam", "gamedate"]), "left")
    return j.select(
        *[F.col(f"d.{c}").alias(c) for c in W.STAR_SCHEMAS["dimmatch"].fieldNames()],
        F.coalesce(F.col("f.in_first"), F.lit(False)).alias("in_first"),
    )

"""Runnable jobs: each takes a session and the folder of landed input tables.

Every function here reads the inputs it needs from ``base`` (one Parquet
table per name: ``raw_pages``, ``schedule_feed``, ``team_lines``,
``team_codes``, ``player_catalog``, ``name_requests``, ``player_aliases``)
and returns the job's result as a DataFrame.  Jobs that maintain stored
tables or reports write them under ``folder`` where they take one; otherwise
under a fresh folder inside the session's checkpoint directory
(``spark.checkpoint.dir``), so runs never share or clobber state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators import matching as MT
from courtflow.plans import extract as E
from courtflow.plans import lookups as LK
from courtflow.plans import performance as PF
from courtflow.plans import players as PL
from courtflow.plans import reports as R
from courtflow.plans import seasons as SN
from courtflow.plans import staging as S
from courtflow.plans import warehouse as W
from courtflow.session import fresh_folder, read_table
from courtflow.sources import pages as P
from courtflow.sources.store import TableStore


def _raw(spark, base):
    return read_table(spark, base, "raw_pages")


def _inputs(spark, base) -> W.Inputs:
    return W.Inputs(
        feed=read_table(spark, base, "schedule_feed"),
        codes=read_table(spark, base, "team_codes"),
        lines=read_table(spark, base, "team_lines"),
        raw=_raw(spark, base),
    )


def _reported(spark: SparkSession, name: str, found: tuple[DataFrame, DataFrame], folder: str | None) -> DataFrame:
    """Stores what a job could not use as table ``{name}_report`` and returns its rows."""
    rows, report = found
    TableStore(spark, folder or fresh_folder(spark, "reports")).write(f"{name}_report", report)
    return rows


# ----------------------------------------------------------------- landings
def latest_pages(spark: SparkSession, base: str) -> DataFrame:
    return P.latest_pages(_raw(spark, base))


def quarantine_failures(spark: SparkSession, base: str) -> DataFrame:
    return E.quarantine_failures(_raw(spark, base))


def page_landing_summary(spark: SparkSession, base: str) -> DataFrame:
    return E.page_landing_summary(_raw(spark, base))


def extract_html_tables(spark: SparkSession, base: str) -> DataFrame:
    return E.extract_html_tables(_raw(spark, base))


def extract_html_elements(spark: SparkSession, base: str) -> DataFrame:
    return E.extract_html_elements(_raw(spark, base))


# ------------------------------------------------------------ page tables
def rosters(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _reported(spark, "rosters", E.rosters(_raw(spark, base)), folder)


def shot_charts(spark: SparkSession, base: str) -> DataFrame:
    return E.shot_charts(_raw(spark, base))


def play_by_play(spark: SparkSession, base: str) -> DataFrame:
    return E.play_by_play(_raw(spark, base))


def team_stats(spark: SparkSession, base: str) -> DataFrame:
    return E.team_stats(_raw(spark, base))


def opponent_stats(spark: SparkSession, base: str) -> DataFrame:
    return E.opponent_stats(_raw(spark, base))


def team_misc(spark: SparkSession, base: str) -> DataFrame:
    return E.team_misc(_raw(spark, base))


def roster_stats(spark: SparkSession, base: str) -> DataFrame:
    return E.roster_stats(_raw(spark, base))


def team_ratings(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _reported(spark, "team_ratings", E.team_ratings(_raw(spark, base), read_table(spark, base, "team_codes")), folder)


def player_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _reported(spark, "player_stats", E.player_stats(_raw(spark, base)), folder)


def game_logs(spark: SparkSession, base: str) -> DataFrame:
    return E.game_logs(_raw(spark, base))


def player_splits(spark: SparkSession, base: str) -> DataFrame:
    return E.player_splits(_raw(spark, base))


def box_scores(spark: SparkSession, base: str) -> DataFrame:
    return E.box_scores(_raw(spark, base))


def all_star_box_scores(spark: SparkSession, base: str) -> DataFrame:
    return E.all_star_box_scores(_raw(spark, base))


def all_star_selections(spark: SparkSession, base: str) -> DataFrame:
    return E.all_star_selections(_raw(spark, base))


def season_schedule(spark: SparkSession, base: str) -> DataFrame:
    return E.season_schedule(_raw(spark, base))


def standings(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _reported(spark, "standings", E.standings(_raw(spark, base)), folder)


def draft_class(spark: SparkSession, base: str) -> DataFrame:
    return E.draft_class(_raw(spark, base))


def injury_report(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _reported(spark, "injury_report", E.injury_report(_raw(spark, base), read_table(spark, base, "team_codes")), folder)


def resolve_game_pages(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return E.resolve_game_pages(i.feed, i.codes, i.raw)


def box_score_for_game(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Box scores of every scheduled game, requested by (date, home, away)."""
    i = _inputs(spark, base)
    games = S.scheduled_games(i.feed, i.codes).select(
        "date", F.col("home_team").alias("team1"), F.col("away_team").alias("team2")
    )
    return _reported(spark, "box_score_for_game", E.box_score_for_game(i.raw, games), folder)


def game_page_coverage(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return E.game_page_coverage(i.feed, i.codes, i.raw)


def reconcile_roster_names(spark: SparkSession, base: str) -> DataFrame:
    return E.reconcile_roster_names(_raw(spark, base))


def box_score_players(spark: SparkSession, base: str) -> DataFrame:
    return PL.box_score_players(_raw(spark, base))


def team_strength(spark: SparkSession, base: str) -> DataFrame:
    return PF.team_strength(read_table(spark, base, "schedule_feed"), read_table(spark, base, "team_codes"))


def clutch_shooting(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return PF.clutch_shooting(i.feed, i.codes, i.raw)


def shot_making(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return PF.shot_making(i.feed, i.codes, i.raw)


def standings_by_date(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return PF.standings_by_date(i.feed, i.codes, i.lines)


# ----------------------------------------------------------------- names
def fuzzy_match_names(spark: SparkSession, base: str) -> DataFrame:
    return MT.fuzzy_match_names(read_table(spark, base, "name_requests"), read_table(spark, base, "player_catalog"))


def player_page_keys(spark: SparkSession, base: str) -> DataFrame:
    return MT.player_page_keys(read_table(spark, base, "player_catalog")).select("ord", "name", "rank", "path")


def resolve_player_pages(spark: SparkSession, base: str) -> DataFrame:
    return LK.resolve_catalogue_pages(
        _raw(spark, base), read_table(spark, base, "player_catalog"), read_table(spark, base, "player_aliases")
    )


def _lookup_inputs(spark, base):
    return (
        read_table(spark, base, "name_requests"),
        read_table(spark, base, "player_catalog"),
        read_table(spark, base, "player_aliases"),
        _raw(spark, base),
    )


def player_stats_by_name(spark: SparkSession, base: str) -> DataFrame:
    return LK.player_stats_by_name(*_lookup_inputs(spark, base))


def game_logs_by_name(spark: SparkSession, base: str) -> DataFrame:
    return LK.game_logs_by_name(*_lookup_inputs(spark, base))


def player_splits_by_name(spark: SparkSession, base: str) -> DataFrame:
    return LK.player_splits_by_name(*_lookup_inputs(spark, base))


def player_headshots(spark: SparkSession, base: str) -> DataFrame:
    return PL.player_headshots(*_lookup_inputs(spark, base))


# ---------------------------------------------------------------- staging
def flatten_nested_json(spark: SparkSession, base: str) -> DataFrame:
    """Every game entry of every parseable schedule document, one row each."""
    return S.schedule_entries(read_table(spark, base, "schedule_feed"))[0]


def team_code_misses(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return S.team_code_misses(i.feed, i.codes)


def _warehouse(spark: SparkSession, folder: str | None = None) -> W.Warehouse:
    return W.Warehouse(spark, folder or fresh_folder(spark, "warehouse"))


def _stage(wh: W.Warehouse, name: str, staged: S.Staged) -> DataFrame:
    """Stores a staging job's rows, with its counts and what it rejected beside them; returns the stored rows."""
    wh.store.replace(name, staged.rows)
    if staged.metrics is not None:
        wh.store.write(f"{name}_counts", staged.metrics)
    if staged.rejects is not None:
        wh.store.replace(f"{name}_rejects", staged.rejects, keep_if_empty=False)
    return wh.store.read(name)


def _store(wh: W.Warehouse, name: str, rows: DataFrame) -> DataFrame:
    wh.store.write(name, rows)
    return wh.store.read(name)


def _stage_schedule(wh: W.Warehouse, base: str) -> DataFrame:
    i = _inputs(wh.spark, base)
    return _stage(wh, "stgschedule", S.stage_schedule(i.feed, i.codes))


def _stage_teams(wh: W.Warehouse, base: str) -> DataFrame:
    return _stage(wh, "stgteam", S.stage_teams(read_table(wh.spark, base, "team_lines")))


def _stage_rosters(wh: W.Warehouse, base: str) -> DataFrame:
    i = _inputs(wh.spark, base)
    return _stage(wh, "stgroster", S.stage_rosters(i.raw, i.lines))


def _stage_shots(wh: W.Warehouse, base: str) -> DataFrame:
    i = _inputs(wh.spark, base)
    return _stage(wh, "stgshotchart", S.stage_shots(i.feed, i.codes, i.raw))


def _stage_plays(wh: W.Warehouse, base: str) -> DataFrame:
    i = _inputs(wh.spark, base)
    return _stage(wh, "stgpbp", S.stage_plays(i.feed, i.codes, i.raw))


def stage_schedule(spark: SparkSession, base: str) -> DataFrame:
    return _stage_schedule(_warehouse(spark), base)


def stage_teams(spark: SparkSession, base: str) -> DataFrame:
    return _stage_teams(_warehouse(spark), base)


def stage_rosters(spark: SparkSession, base: str) -> DataFrame:
    return _stage_rosters(_warehouse(spark), base)


def stage_shots(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _stage_shots(_warehouse(spark, folder), base)


def stage_plays(spark: SparkSession, base: str) -> DataFrame:
    return _stage_plays(_warehouse(spark), base)


# ------------------------------------------------------------------ clean
def _clean_schedule(wh: W.Warehouse, base: str) -> DataFrame:
    return _store(wh, "transformschedule", W.clean_schedule(_stage_schedule(wh, base)))


def _clean_rosters(wh: W.Warehouse, base: str) -> DataFrame:
    return _store(wh, "transformroster", W.clean_rosters(_stage_rosters(wh, base), stored_input=True))


def _clean_teams(wh: W.Warehouse, base: str) -> DataFrame:
    return _store(wh, "transformteam", W.clean_teams(_stage_teams(wh, base)))


def _clean_shots(wh: W.Warehouse, base: str) -> DataFrame:
    return _store(wh, "transformshotchart", W.clean_shots(_stage_shots(wh, base), stored_input=True))


def clean_schedule(spark: SparkSession, base: str) -> DataFrame:
    return _clean_schedule(_warehouse(spark), base).drop("src_ord")


def clean_rosters(spark: SparkSession, base: str) -> DataFrame:
    return _clean_rosters(_warehouse(spark), base).drop("src_ord")


def clean_teams(spark: SparkSession, base: str) -> DataFrame:
    return _clean_teams(_warehouse(spark), base).drop("line_no")


def clean_shots(spark: SparkSession, base: str) -> DataFrame:
    return _clean_shots(_warehouse(spark), base).drop("src_ord")


def clean_plays(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark)
    plays = W.clean_plays(_stage_plays(wh, base), stored_input=True)
    return _store(wh, "transformpbp", plays).drop("src_ord")


# --------------------------------------------------------- star and runs
def _refreshed(spark: SparkSession, base: str, layer: str = "all") -> W.Warehouse:
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.refresh(_inputs(spark, base), layer)
    return wh


def _dimension(wh: W.Warehouse, name: str, merge, batch: DataFrame) -> DataFrame:
    """Merges a clean batch into a dimension and stores it, with the number of rows inserted and updated.

    A batch that repeats keys leaves the dimension as it was; its keys are stored as rejects.
    """
    result = merge(wh.table(name), batch, stored_input=True, target_empty=not wh.store.exists(name))
    if result.refused is not None:
        wh.store.write(f"{name}_rejects", result.refused)
    wh.store.write(name, result.table)
    log = W.RunLog(inserted={name: result.inserted}, updated={name: result.updated} if result.updated is not None else {})
    wh.store.write(f"{name}_counts", R.star_load_report(wh, log, [name]))
    return wh.table(name)


def dim_team(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder)
    return _dimension(wh, "dimteam", W.dim_team, _clean_teams(wh, base))


def dim_match(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder)
    return _dimension(wh, "dimmatch", W.dim_match, _clean_schedule(wh, base))


def dim_player(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark)
    return _dimension(wh, "dimplayer", W.dim_player, _clean_rosters(wh, base))


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark)
    return _dimension(wh, "dimtime", W.dim_time, _clean_shots(wh, base))


def dim_player_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every player's dated versions; roster rows without a player link are stored as rejects."""
    wh, i = _warehouse(spark, folder), _inputs(spark, base)
    versions, unlinked = PL.player_history(i.raw, i.lines)
    wh.store.write("dimplayerhistory_rejects", unlinked)
    return _store(wh, "dimplayerhistory", versions)


def fact_shots(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The shot facts of a full load; the rows it inserted and updated are stored as ``star_counts``."""
    wh = _warehouse(spark, folder)
    wh.store.write("star_counts", R.star_load_report(wh, wh.refresh(_inputs(spark, base))))
    return wh.table("fcshoot")


def classify_shot_zone(spark: SparkSession, base: str) -> DataFrame:
    shots = clean_shots(spark, base)
    return shots.select("shotid", C.shot_zone("xpos", "ypos", "distance").alias("shotzone"))


def shot_rejects(spark: SparkSession, base: str) -> DataFrame:
    return R.shot_rejects(_refreshed(spark, base))


def shot_zone_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.shot_zone_summary(_refreshed(spark, base))


def player_zone_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.player_zone_profile(_refreshed(spark, base))


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    return R.load_metrics(_inputs(spark, base))


def audit_constraints(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_constraints(_refreshed(spark, base))


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Every fact after a full load, whose metrics, audit and rejects are stored beside the tables."""
    wh, inputs = W.Warehouse(spark, fresh_folder(spark, "warehouse")), _inputs(spark, base)
    R.store_run_reports(wh, inputs, wh.refresh(inputs))
    return wh.facts()


def warehouse_season_load(spark: SparkSession, base: str) -> DataFrame:
    """Every fact after loading each season with a scheduled game in turn."""
    wh = SN.SeasonWarehouse(spark, fresh_folder(spark, "warehouse"))
    wh.load(_inputs(spark, base))
    return wh.facts()


def load_staging_layer(spark: SparkSession, base: str) -> DataFrame:
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.load_staging(_inputs(spark, base))
    return R.table_sizes(wh, W.STAGING_TABLES)


def load_clean_layer(spark: SparkSession, base: str) -> DataFrame:
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.load_staging(_inputs(spark, base))
    wh.load_clean()
    return R.table_sizes(wh, W.CLEAN_TABLES)


def load_star_layer(spark: SparkSession, base: str) -> DataFrame:
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.load_staging(_inputs(spark, base))
    wh.load_clean()
    return R.star_load_report(wh, wh.load_star())


def warehouse_resume(spark: SparkSession, base: str) -> DataFrame:
    """A refresh stopped after its staging and clean layers, then run again."""
    wh = W.Warehouse(spark, fresh_folder(spark, "warehouse"))
    inputs = _inputs(spark, base)
    wh.load_staging(inputs)
    wh.load_clean()
    wh.store.write("dimteam", W.dim_team(wh.table("dimteam"), wh.store.read("transformteam")).table)
    wh.refresh(inputs)
    return wh.facts()


def warehouse_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Two schedule rounds split at the median publish time of the feed."""
    feed = read_table(spark, base, "schedule_feed")
    cutoff = feed.agg(F.percentile_approx("fetched_at", 0.5).alias("t"))
    return R.incremental_match_load(
        spark, feed, read_table(spark, base, "team_codes"), cutoff, fresh_folder(spark, "warehouse")
    )


# -------------------------------------------------------------- streaming
def stream_shot_staging(spark: SparkSession, base: str) -> DataFrame:
    from courtflow.streaming import pages as SP

    i = _inputs(spark, base)
    return SP.run_shot_staging(spark, i.feed, i.codes, base, fresh_folder(spark, "stream"))


def stream_schedule_upsert(spark: SparkSession, base: str) -> DataFrame:
    from courtflow.streaming import schedule as SS

    return SS.run_schedule_upsert(
        spark, base, read_table(spark, base, "team_codes"), fresh_folder(spark, "stream")
    )


def injury_history_stream(spark: SparkSession, base: str) -> DataFrame:
    from courtflow.streaming import pages as SP

    return SP.run_injury_history(spark, base, read_table(spark, base, "team_codes"), fresh_folder(spark, "stream"))

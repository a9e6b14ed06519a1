"""Page-extraction jobs: one table for all landed pages of a kind.

Each job takes ``raw_pages`` and returns rows for every page at once, with
the page's key columns (page_id, team, season, game_date) on every row.  A
job keeps the newest usable landing of each address, parses only the tables
or elements it needs (selected inside the Python task), and does the rest
with native expressions and windows partitioned by page, which are bounded
by the size of one page.

Stat tables come out long, as ``(keys..., pos, stat, value)``: column sets
differ between pages and seasons, and a long table keeps one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators import matching as MT
from courtflow.plans import staging as S
from courtflow.session import checkpointed
from courtflow.sources import pages as P

PAGE_KEYS = ("page_id", "team", "season", "game_date")


def league_of(url) -> Column:
    """The league code: the first path segment of a page address."""
    return F.regexp_extract(F.col(url) if isinstance(url, str) else url, r"^[a-z]+://[^/]+/([^/?#]+)", 1)


def _check(value, allowed, what):
    if value not in allowed:
        raise ValueError(f"{what} must be one of {sorted(allowed)}, not {value!r}")


def _by_page(order="row_idx") -> Window:
    return Window.partitionBy("page_id").orderBy(order)


def _first_table(pages: DataFrame, keep, table_filter: dict, newest: P.Newest = None) -> DataFrame:
    """Rows of the first selected table of each page (chosen inside the task)."""
    return P.extract_tables(pages, keep=keep, table_filter={**table_filter, "first": True}, newest=newest)


def _landings(raw: DataFrame, kind: str):
    """Usable landings of a kind, of which the newest of each address counts."""
    return P.usable_pages(raw, [kind]), P.BY_URL


def _pages_without(tables: DataFrame, reason: str) -> DataFrame:
    """Landings of which only the marker row is among ``tables``."""
    found = tables.groupBy("page_id", "url").agg(F.count("table_idx").alias("n"))
    return found.filter("n = 0").select("page_id", "url", F.lit(reason).alias("reason"))


def _first_row_where(rows: DataFrame, cond: Column, group=("page_id",)) -> DataFrame:
    """The first row (smallest row_idx) per group among rows where ``cond``."""
    w = Window.partitionBy(*group).orderBy("row_idx")
    return rows.filter(cond).withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def _marker_idx(rows: DataFrame, cond: Column, group=("page_id", "table_idx")) -> DataFrame:
    """Adds ``_marker``: row_idx of the first row where ``cond`` in its group."""
    w = Window.partitionBy(*group)
    return rows.withColumn("_marker", F.min(F.when(cond, F.col("row_idx"))).over(w))


# ------------------------------------------------------------- landings
# The same summary in plain SQL over a raw_pages table.
PAGE_LANDING_SUMMARY_SQL = """
WITH per_url AS (
  SELECT kind, url, count(*) AS n,
         sum(CASE WHEN status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END) AS ok,
         max(fetched_at) AS last
  FROM raw_pages GROUP BY kind, url)
SELECT kind, sum(n) AS landings, sum(ok) AS usable, sum(n) - sum(ok) AS failed,
       count(url) AS urls, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS refetched_urls,
       max(last) AS latest_at
FROM per_url GROUP BY kind
"""


def page_landing_summary(raw: DataFrame) -> DataFrame:
    """Landings, usable and failed rows, urls and re-fetched urls per kind.

    Two aggregation levels, (kind, url) then kind, each combined map-side, so
    a url polled millions of times costs one partial row per task.
    """
    per_url = raw.groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(P.is_usable()).alias("ok"),
        F.max("fetched_at").alias("last"),
    )
    return per_url.groupBy("kind").agg(
        F.sum("n").cast("long").alias("landings"),
        F.sum("ok").cast("long").alias("usable"),
        (F.sum("n") - F.sum("ok")).cast("long").alias("failed"),
        F.count(F.col("url")).cast("long").alias("urls"),
        F.count_if(F.col("n") > 1).cast("long").alias("refetched_urls"),
        F.max("last").alias("latest_at"),
    )


def _has_table(attr: str, pattern: str) -> Column:
    """Raw html holds a <table> whose ``attr`` matches ``pattern`` (comments count)."""
    return F.col("html").rlike(rf"(?is)<table\b[^>]*\b{attr}\s*=\s*[\"']?{pattern}")


def required_content() -> dict:
    """What each kind of page must hold to be usable, as html tests."""
    return {
        "day_index": F.col("html").rlike(r"(?is)<table\b[^>]*\bclass\s*=\s*[\"']?([^\"'>]*\s)?teams([\s\"'>]|\z)"),
        "shot_chart": F.col("html").rlike(r"(?is)<div\b[^>]*\bid\s*=\s*[\"']?shots-"),
        "box_score": _has_table("id", "box-"),
        "pbp": _has_table("id", r"pbp[\"'\s>]"),
        "team": _has_table("id", r"roster[\"'\s>]"),
        "ratings": _has_table("id", r"ratings[\"'\s>]"),
        "schedule": _has_table("id", r"schedule[\"'\s>]"),
        "standings": _has_table("id", r"standings_e[\"'\s>]") & _has_table("id", r"standings_w[\"'\s>]"),
        "player": F.col("html").rlike(r"(?is)<h1\b[^>]*>((?!</h1>).)*<span\b"),
        "game_log": _has_table("id", r"pgl_basic(_playoffs)?[\"'\s>]"),
        "all_star": F.size(F.split(F.col("html"), r"(?i)<table\b")) >= 4,
        "draft": F.col("html").rlike(r"(?i)<table\b"),
        "splits": F.col("html").rlike(r"(?i)<table\b"),
        "injuries": F.col("html").rlike(r"(?i)<table\b"),
    }


def quarantine_failures(raw: DataFrame) -> DataFrame:
    """Landings a job cannot use, with the first reason that holds.

    The content checks are regular expressions over the raw text, run in the
    JVM, so failing pages are found without parsing any HTML.
    """
    content = F.lit(None).cast("string")
    for kind, ok in required_content().items():
        content = F.when((F.col("kind") == kind) & ~ok, F.lit("missing_content")).otherwise(content)
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(F.col("html").isNull() | F.col("html").rlike(r"^\s*\z"), F.lit("empty_body"))
        .otherwise(content)
    )
    out = raw.select("page_id", "kind", "url", reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def extract_html_tables(raw: DataFrame) -> DataFrame:
    """Every table of every usable landing as ordered rows of cell text."""
    pages = raw.filter(P.is_usable())
    rows = P.extract_tables(pages, keep=("page_id",), collapse_text=True)
    return rows.select("page_id", "table_idx", "table_id", "row_idx", "header", "cells")


DEFAULT_TAGS = ("a", "div", "h1", "h2", "span", "li")


def extract_html_elements(raw: DataFrame, tags=DEFAULT_TAGS) -> DataFrame:
    """Attributes and text of chosen elements of every usable landing."""
    pages = raw.filter(P.is_usable())
    els = P.extract_elements(pages, tags, keep=("page_id",))
    return els.select("page_id", "ord", "tag", "attrs", "text", "parent_id")


# ---------------------------------------------------------------- rosters
def rosters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster rows of every landed team page, and the pages without one."""
    pages, newest = _landings(raw, "team")
    tables = S.roster_tables(pages, newest, markers=True)
    kept = S.roster_fields(tables).filter(F.col("player").isNotNull())
    kept = kept.withColumn("seq", F.row_number().over(_by_page()).cast("int"))
    out = S.shape_roster(kept).select(
        "page_id", "seq", "team", "season", *S.ROSTER_FIELDS
    )
    missing = _pages_without(tables, "no_roster_table")
    return out, missing


# ------------------------------------------------------------ shot charts
def shot_charts(raw: DataFrame) -> DataFrame:
    """Every shot marker of every landed shot chart."""
    pages, newest = _landings(raw, "shot_chart")
    m = S.shot_markers(pages, keep=("page_id",), newest=newest)
    return m.select("page_id", "seq", "team", *S.SHOT_COLUMNS)


# ----------------------------------------------------------- play by play
def play_by_play(raw: DataFrame, swap: bool = False) -> DataFrame:
    """Plays of every landed play-by-play page (left column as home)."""
    pages, newest = _landings(raw, "pbp")
    plays = S.play_rows(pages, keep=("page_id",), swap=swap, newest=newest)
    plays = plays.withColumn("seq", F.row_number().over(_by_page()).cast("int"))
    return plays.select("page_id", "seq", *S.PLAY_COLUMNS)


# -------------------------------------------------------------- team pages
TEAM_LABELS = {"TOTALS": "Team", "PER_GAME": "Team/G", "RANK": "Lg Rank", "YEAR/YEAR": "Year/Year"}
OPPONENT_LABELS = {"PER_GAME": "Opponent/G", "TOTALS": "Opponent", "RANK": "Lg Rank", "YEAR/YEAR": "Year/Year"}
MISC_LABELS = {"TOTALS": "Team", "RANK": "Lg Rank"}


def _team_tables(raw: DataFrame, table_id: str) -> DataFrame:
    pages, newest = _landings(raw, "team")
    return _first_table(pages, ("page_id", "team", "season"), {"ids": [table_id]}, newest)


def _pick_line(rows: DataFrame, label: str) -> DataFrame:
    line = _first_row_where(rows, P.cell(1) == label)
    return P.cells_long(line, ["page_id", "team", "season"], skip_first=1)


def team_stats(raw: DataFrame, data_format: str = "TOTALS") -> DataFrame:
    """The team's own season line, before the first 'Opponent' row."""
    _check(data_format, TEAM_LABELS, "data_format")
    rows = _marker_idx(_team_tables(raw, "team_and_opponent"), P.cell(1) == "Opponent")
    rows = rows.filter(F.col("_marker").isNull() | (F.col("row_idx") < F.col("_marker")))
    return _pick_line(rows, TEAM_LABELS[data_format])


def opponent_stats(raw: DataFrame, data_format: str = "PER_GAME") -> DataFrame:
    """Opponents' season line, from the first 'Opponent' row onward."""
    _check(data_format, OPPONENT_LABELS, "data_format")
    rows = _marker_idx(_team_tables(raw, "team_and_opponent"), P.cell(1) == "Opponent")
    rows = rows.filter(F.col("row_idx") >= F.col("_marker"))
    return _pick_line(rows, OPPONENT_LABELS[data_format])


def team_misc(raw: DataFrame, data_format: str = "TOTALS") -> DataFrame:
    """Misc line (or its league ranks) of table#team_misc."""
    _check(data_format, MISC_LABELS, "data_format")
    out = _pick_line(_team_tables(raw, "team_misc"), MISC_LABELS[data_format])
    stat = F.when(F.col("stat") == "Arena", "ARENA").when(F.col("stat") == "Attendance", "ATTENDANCE")
    return out.withColumn("stat", F.coalesce(stat, F.col("stat")))


ROSTER_STAT_FORMATS = ("PER_GAME", "TOTALS", "PER_MINUTE", "PER_POSS", "ADVANCED")


def roster_stats(raw: DataFrame, data_format: str = "PER_GAME", playoffs: bool = False) -> DataFrame:
    """Per-player season stats of a team page, names spelled as on its roster."""
    _check(data_format, ROSTER_STAT_FORMATS, "data_format")
    table_id = ("playoffs_" if playoffs else "") + data_format.lower()
    pages, newest = _landings(raw, "team")
    rows = _first_table(pages, ("page_id", "team", "season"), {"ids": [table_id]}, newest)
    rows = rows.select(
        "page_id", "team", "season", F.col("row_idx").alias("seq"), "header", "cells",
        P.cell_named("Player").alias("player_raw"),
        P.cell_named("Age").alias("age"),
        P.cell_named("Pos").alias("pos_played"),
    )
    roster = S.roster_rows(pages, newest).filter(F.col("player").isNotNull())
    roster = roster.select("page_id", F.col("row_idx").alias("rseq"), F.col("player").alias("candidate"))
    names = MT.reconcile_names(
        rows.select("page_id", "seq", "player_raw").distinct(), roster, ["page_id"], "player_raw", "rseq"
    )
    rows = rows.join(names, ["page_id", "seq", "player_raw"], "left")
    long = P.cells_long(
        rows, ["page_id", "team", "season", "seq", "player", "age", "pos_played"],
        skip_names=("Rk", "Player", "Age", "Pos"),
    )
    return long


def team_ratings(raw: DataFrame, codes: DataFrame, teams=()) -> tuple[DataFrame, DataFrame]:
    """Complete rating rows with team codes and season label, and unknown names."""
    pages, newest = _landings(raw, "ratings")
    rows = _first_table(pages, ("page_id", "season"), {"ids": ["ratings"]}, newest)
    rows = rows.withColumn("header", F.transform("header", lambda h: F.upper(h)))
    rk = F.get(F.col("cells"), F.array_position("header", "RK").cast("int") - 1)
    name = F.get(F.col("cells"), F.array_position("header", "TEAM").cast("int") - 1)
    complete = (F.size("cells") >= F.size("header")) & ~F.exists("cells", lambda c: c == "")
    rows = rows.filter(complete & ~rk.eqNullSafe(F.lit("Rk"))).withColumn("rk", rk).withColumn(
        "team_name", F.upper(name)
    )
    lookup = codes.select(F.col("name").alias("team_name"), F.col("code").alias("team"))
    joined = checkpointed(rows.join(lookup, "team_name", "left"))
    unknown = joined.filter(F.col("team").isNull()).select("page_id", "rk", "team_name")
    known = joined.filter(F.col("team").isNotNull())
    if teams:
        known = known.filter(F.col("team").isin(list(teams)))
    known = known.withColumn("season_label", C.season_label("season"))
    long = P.cells_long(known, ["page_id", "season_label", "rk", "team"], skip_names=("RK",))
    return long.select("page_id", "season_label", "rk", "team", "pos", "stat", "value"), unknown


# ------------------------------------------------------------ player pages
PLAYER_STAT_TYPES = ("PER_GAME", "TOTALS", "ADVANCED", "PER_MINUTE", "PER_POSS")


def player_names(pages: DataFrame, newest: P.Newest = None) -> DataFrame:
    """(page_id, name): text of the first span inside the first h1 of a page."""
    return heading_names(P.extract_elements(pages, ["h1", "span"], keep=("page_id",), newest=newest))


def landed_names(raw: DataFrame) -> DataFrame:
    """(page_id, url, name) of the newest landing of every player page; name is NULL without a heading."""
    pages, newest = _landings(raw, "player")
    els = P.extract_elements(pages, ["h1", "span"], keep=("page_id",), newest=newest, markers=True)
    return els.filter(F.col("ord").isNull()).select("page_id", "url").join(heading_names(els), "page_id", "left")


def heading_names(els: DataFrame) -> DataFrame:
    """(page_id, name) from the h1 and span elements of pages."""
    h1 = els.filter(F.col("tag") == "h1").groupBy("page_id").agg(F.array_sort(F.collect_list("ord")).alias("h1s"))
    h1 = h1.select("page_id", F.col("h1s")[0].alias("h1"), F.get("h1s", F.lit(1)).alias("next_h1"))
    spans = els.filter(F.col("tag") == "span").join(h1, "page_id")
    spans = spans.filter(F.col("lineage").rlike(r"(^|>)h1([#.][^>]*)?(>|\z)") & (F.col("ord") > F.col("h1")))
    spans = spans.filter((F.col("parent_ord") >= F.col("h1")) & (F.col("next_h1").isNull() | (F.col("ord") < F.col("next_h1"))))
    return spans.groupBy("page_id").agg(F.min_by("text", "ord").alias("name"))


def player_stats(raw: DataFrame, stat_type: str = "PER_GAME", playoffs: bool = False,
                 career: bool = False, chosen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Season rows (or career rows) of a stat table of player pages.

    ``chosen`` (page_id) names the pages to read, by default the newest of each address.
    """
    _check(stat_type, PLAYER_STAT_TYPES, "stat_type")
    table_id = ("playoffs_" if playoffs else "") + stat_type.lower()
    pages, newest = _landings(raw, "player")
    if chosen is not None:
        newest = P.landing_order(raw, chosen)
    rows = _first_table(pages, ("page_id",), {"ids": [table_id]}, newest)
    rows = checkpointed(_marker_idx(rows, P.cell(1) == "Career"))
    if career:
        kept = rows.filter(F.col("row_idx") >= F.col("_marker") + 2)
    else:
        kept = rows.filter(F.col("row_idx") < F.col("_marker"))
    kept = kept.join(player_names(pages, newest), "page_id", "left").withColumnRenamed("row_idx", "seq")
    out = P.cells_long(kept, ["page_id", "name", "seq"])
    have = rows.filter(F.col("_marker").isNotNull()).select("page_id").distinct()
    counted = P.newest_landings(raw, ["player"]) if chosen is None else newest
    listed = raw.select("page_id", "url", "src_ord").join(counted, "src_ord", "left_semi").drop("src_ord")
    missing = listed.join(have, "page_id", "left_anti").select(
        "page_id", "url", F.lit("no_table_or_career_row").alias("reason")
    )
    return out.select("page_id", "name", "seq", "pos", "stat", "value"), missing


GAME_LOG_SKIP = ("Rk", "G", "Date", "Age", "Tm", "Opp")


def game_logs(raw: DataFrame, playoffs: bool = False, chosen: DataFrame | None = None) -> DataFrame:
    """Game rows of player game logs with a home/away flag, of the pages ``chosen`` (page_id) or all."""
    table_id = "pgl_basic_playoffs" if playoffs else "pgl_basic"
    pages, newest = _landings(raw, "game_log")
    if chosen is not None:
        newest = P.landing_order(raw, chosen)
    rows = _first_table(pages, ("page_id", "season"), {"ids": [table_id]}, newest)
    rows = rows.filter(~P.cell_named("Rk").eqNullSafe(F.lit("Rk")))
    blanks = F.filter(
        F.transform(F.arrays_zip(F.col("header").alias("h"), F.sequence(F.lit(1), F.size("header")).alias("i")),
                    lambda z: F.when(z["h"] == "", z["i"])),
        lambda x: x.isNotNull(),
    )
    at = F.get(F.col("cells"), F.get(blanks, 0) - 1)
    res = F.get(F.col("cells"), F.get(blanks, 1) - 1)
    rows = rows.select(
        "page_id", "season", F.col("row_idx").alias("seq"),
        F.try_to_date(P.cell_named("Date"), "yyyy-MM-dd").alias("date"),
        P.cell_named("Age").alias("age"),
        P.cell_named("Tm").alias("tm"),
        F.when(at == "@", "AWAY").otherwise("HOME").alias("home_away"),
        P.cell_named("Opp").alias("opp"),
        F.when(res != "", res).alias("result"),
        "header", "cells",
    )
    long = P.cells_long(rows, ["page_id", "season", "seq", "date", "age", "tm", "home_away", "opp", "result"])
    return long.filter(F.col("stat").isNotNull() & (F.col("stat") != "") & ~F.col("stat").isin(list(GAME_LOG_SKIP)))


SPLIT_GROUPS = {"PER_GAME": "Per Game", "SHOOTING": "Shooting", "ADVANCED": "Advanced", "TOTALS": "Totals"}


def player_splits(raw: DataFrame, stat_type: str = "PER_GAME", chosen: DataFrame | None = None) -> DataFrame:
    """One stat group of season splits, split labels carried down, of the pages ``chosen`` (page_id) or all."""
    _check(stat_type, SPLIT_GROUPS, "stat_type")
    group = SPLIT_GROUPS[stat_type]
    pages, newest = _landings(raw, "splits")
    if chosen is not None:
        newest = P.landing_order(raw, chosen)
    rows = P.extract_tables(pages, keep=("page_id", "season"), table_filter={"positions": [1]}, newest=newest)
    split = P.cell_named("Split")
    w = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("split", F.last(split, ignorenulls=True).over(w))
    value_label = P.cell_named("Value")
    rows = rows.withColumn("value_label", value_label).filter(
        value_label.isNull() | ~(value_label.contains("Total") | value_label.contains("Value"))
    )
    z = F.posexplode(
        F.arrays_zip(F.col("top").alias("t"), F.col("header").alias("h"), F.col("cells").alias("c"))
    )
    out = rows.select("page_id", "season", F.col("row_idx").alias("seq"), "split", "value_label", z.alias("p0", "x"))
    out = out.filter(F.col("x.t") == group).select(
        "page_id", "season", "seq", "split", "value_label",
        (F.col("p0") + 1).cast("int").alias("pos"),
        F.col("x.h").alias("stat"),
        F.when(F.col("x.c") != "", F.col("x.c")).alias("value"),
    )
    return out


# --------------------------------------------------------------- box scores
BOX_PERIODS = ("GAME", "Q1", "Q2", "Q3", "Q4", "H1", "H2")
BOX_TYPES = ("BASIC", "ADVANCED")


def check_box_args(period: str, stat_type: str) -> None:
    _check(period, BOX_PERIODS, "period")
    _check(stat_type, BOX_TYPES, "stat_type")
    if stat_type == "ADVANCED" and period != "GAME":
        raise ValueError("ADVANCED box scores exist only for period GAME")


def box_score_rows(pages: DataFrame, period: str = "GAME", stat_type: str = "BASIC",
                   newest: P.Newest = None) -> DataFrame:
    """Box score rows (wide) of the given pages: one per kept table row."""
    check_box_args(period, stat_type)
    suffix = f"-{period.lower()}-{stat_type.lower()}"
    rows = P.extract_tables(
        pages, keep=("page_id", "game_date", "season"), table_filter={"id_prefixes": ["box-"]}, newest=newest
    )
    rows = rows.filter(F.col("table_id").rlike("^box-[^-]+" + suffix.replace("-", r"\-") + r"\z"))
    rows = rows.withColumn("team", F.regexp_extract("table_id", r"^box-([^-]+)-", 1))
    first = Window.partitionBy("page_id", "team")
    rows = rows.withColumn("_t", F.min("table_idx").over(first)).filter(F.col("table_idx") == F.col("_t"))
    return rows.filter(~P.cell(1).eqNullSafe(F.lit("Reserves"))).select(
        "page_id", "game_date", "season", "team", F.col("row_idx").alias("seq"),
        P.cell(1).alias("player"), "header", "cells",
    )


def box_scores(raw: DataFrame, period: str = "GAME", stat_type: str = "BASIC") -> DataFrame:
    """Both teams' box score of every landed box-score page, long."""
    check_box_args(period, stat_type)
    pages, newest = _landings(raw, "box_score")
    rows = box_score_rows(pages, period, stat_type, newest)
    return P.cells_long(rows, ["page_id", "game_date", "season", "team", "seq", "player"], skip_first=1)


# ---------------------------------------------------------------- all-star
SELECTION_LINEAGE = r"(^|>)ul[#.]([^>]*\.)?page_index(\.[^>]*)?>li([#.][^>]*)?\z"


def _selection_links(raw: DataFrame) -> DataFrame:
    """(page_id, season, seq, player, href, side) of all-star selections."""
    pages, newest = _landings(raw, "all_star")
    els = P.extract_elements(pages, ["div", "a"], keep=("page_id", "season"), newest=newest)
    divs = els.filter((F.col("tag") == "div") & F.col("lineage").rlike(SELECTION_LINEAGE))
    divs = divs.withColumn("seq", F.row_number().over(_by_page("ord")).cast("int"))
    links = els.filter(F.col("tag") == "a").groupBy("page_id", F.col("parent_ord").alias("ord")).agg(
        F.min_by("text", "ord").alias("player"), F.min_by(F.col("attrs")["href"], "ord").alias("href")
    )
    joined = divs.drop("parent_ord").join(links, ["page_id", "ord"], "left")
    after = F.when(
        F.col("player").isNotNull() & F.col("text").startswith(F.col("player")),
        F.substring(F.col("text"), F.length("player") + 1, F.length("text")),
    ).otherwise(F.col("text"))
    side = F.regexp_extract(after, r"\(([^)]*)\)", 1)
    has = after.rlike(r"\([^)]*\)")
    return joined.select(
        "page_id", "season", "seq", F.trim(F.col("player")).alias("player"), "href",
        F.when(has, F.trim(side)).alias("side"),
    )


def all_star_selections(raw: DataFrame) -> DataFrame:
    """Selections listed on all-star pages, with their side."""
    return _selection_links(raw).drop("href")


def season_team_of_players(raw: DataFrame, picks: DataFrame) -> DataFrame:
    """(href, season, tm): first team listed on each linked player's page for a season.

    Links meet the landed player pages on the page file name (an equi-join)
    with an ends-with check on the full address; the team is the Tm cell of
    the first per-game row whose Season is the season's label.
    """
    players = P.latest_pages(raw, ["player"])
    ends = players.select("page_id", "url", _file_name(F.col("url")).alias("_f"))
    want = picks.select("href", "season").distinct().withColumn("_f", _file_name(F.col("href")))
    linked = want.join(ends, "_f").filter(F.col("url").endswith(F.col("href"))).select("href", "season", "page_id")
    stats, _ = player_stats(raw, chosen=linked)
    seasons = stats.filter(F.col("stat") == "Season").select("page_id", "seq", F.col("value").alias("label"))
    teams = stats.filter(F.col("stat") == "Tm").select("page_id", "seq", F.col("value").alias("tm"))
    rows = seasons.join(teams, ["page_id", "seq"])
    hit = linked.join(rows, "page_id").filter(F.col("label") == C.season_label("season"))
    return hit.groupBy("href", "season").agg(F.min_by("tm", "seq").alias("tm"))


def all_star_box_scores(raw: DataFrame) -> DataFrame:
    """Both all-star teams' box scores per season, with non-playing selections.

    The second and third tables of a page are the two teams, named in order
    by the page's section headings.  The team totals row (MP 'Totals') is
    dropped, then the row that is last after it.  Selected players of a side
    who are missing from its box (names compared folded) are added with no
    stats and with the first team their own page lists for that season.
    Output is long: one row per player and stat column, ``played`` false for
    the added players.
    """
    pages, newest = _landings(raw, "all_star")
    rows = P.extract_tables(pages, keep=("page_id", "season"), table_filter={"positions": [2, 3]}, newest=newest)
    heads = P.extract_elements(pages, ["h2"], keep=("page_id",), newest=newest)
    heads = heads.filter(F.col("lineage").rlike(r"div[#.]([^>]*\.)?section_heading(\.[^>]*)?\z"))
    heads = heads.withColumn("k", F.row_number().over(_by_page("ord")) + 1).select(
        "page_id", F.col("k").alias("table_idx"), F.col("text").alias("team")
    )
    rows = rows.filter(~P.cell_named("MP").eqNullSafe(F.lit("Totals")))
    last = Window.partitionBy("page_id", "table_idx")
    rows = rows.withColumn("_last", F.max("row_idx").over(last)).filter(F.col("row_idx") < F.col("_last"))
    rows = rows.join(heads, ["page_id", "table_idx"], "left").select(
        "page_id", "season", "team", F.col("row_idx").alias("seq"), P.cell(1).alias("player"),
        P.cell_named("Tm").alias("tm"), "header", "cells",
    )
    played = P.cells_long(rows, ["page_id", "season", "team", "seq", "player", "tm"], skip_first=1)
    played = played.withColumn("played", F.lit(True))
    picks = _selection_links(raw)
    sides = heads.select("page_id", "team", F.regexp_extract("team", r"(\S+)\s*\z", 1).alias("side"))
    picks = picks.join(sides, ["page_id", "side"])
    box_names = rows.select("page_id", "team", MT.fold_key("player").alias("_k")).distinct()
    absent = picks.withColumn("_k", MT.fold_key("player")).join(box_names, ["page_id", "team", "_k"], "left_anti")
    absent = absent.join(season_team_of_players(raw, absent), ["href", "season"], "left")
    offset = rows.groupBy("page_id", "team").agg(F.max("seq").alias("_m"))
    absent = absent.join(offset, ["page_id", "team"], "left").select(
        "page_id", "season", "team",
        (F.coalesce(F.col("_m"), F.lit(0)) + F.col("seq")).cast("int").alias("seq"),
        "player", "tm", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("stat"), F.lit(None).cast("string").alias("value"),
        F.lit(False).alias("played"),
    )
    return played.unionByName(absent)


# ------------------------------------------------------------- season pages
MONTHS = ["october", "november", "december", "january", "february", "march", "april",
          "may", "june", "july", "august", "september"]
PLAYOFF_CUTOVER = {2020: "2020-08-17"}


def season_schedule(raw: DataFrame, playoffs: bool = False) -> DataFrame:
    """Every game of a season from its monthly schedule pages."""
    pages, newest = _landings(raw, "schedule")
    rows = _first_table(pages, ("page_id", "season", "url"), {"ids": ["schedule"]}, newest)
    month_name = F.lower(F.regexp_extract("url", r"games-([A-Za-z]+)", 1))
    month_idx = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name)
    rows = rows.withColumn("_m", F.when(month_idx > 0, month_idx).otherwise(F.lit(99)))
    # A season is one league's season: leagues never share a window.
    rows = rows.withColumn("_league", league_of("url"))
    order = Window.partitionBy("_league", "season").orderBy("_m", "page_id", "row_idx")
    rows = rows.withColumn("_o", F.row_number().over(order))
    is_marker = P.cell(1) == "Playoffs"
    rows = rows.withColumn(
        "_marker", F.min(F.when(is_marker, F.col("_o"))).over(Window.partitionBy("_league", "season"))
    )
    date = C.parse_weekday_date(P.cell(1))
    rows = rows.withColumn("date", date).filter(F.col("date").isNotNull())
    cut = F.lit(None).cast("date")
    for season, day in PLAYOFF_CUTOVER.items():
        cut = F.when(F.col("season") == season, F.to_date(F.lit(day))).otherwise(cut)
    is_playoff = F.when(cut.isNotNull(), F.col("date") >= cut).otherwise(
        F.col("_marker").isNotNull() & (F.col("_o") > F.col("_marker"))
    )
    rows = rows.filter(is_playoff if playoffs else ~is_playoff)
    return rows.select(
        "season", "date",
        P.cell(3).alias("visitor"), P.cell(4).try_cast("int").alias("visitor_pts"),
        P.cell(5).alias("home"), P.cell(6).try_cast("int").alias("home_pts"),
    )


STANDING_FIELDS = {"w": "W", "l": "L", "wl_pct": "W/L%", "gb": "GB", "pw": "PW", "pl": "PL",
                   "ps_g": "PS/G", "pa_g": "PA/G"}


def standings(raw: DataFrame, date=None) -> tuple[DataFrame, DataFrame]:
    """East and west standings of each landed standings page.

    A page gives rows only when it holds both tables, with data rows or
    without; the test is a window over the page's own rows, so the page is
    parsed once.
    """
    pages, newest = _landings(raw, "standings")
    if date is not None:
        pages = pages.filter(F.col("game_date") == F.lit(date).cast("date"))
    tables = P.extract_tables(
        pages, keep=("page_id", "game_date"),
        table_filter={"ids": ["standings_e", "standings_w"], "empty": True}, newest=newest, markers=True,
    )
    rows = tables.filter(F.col("table_idx").isNotNull())
    first = Window.partitionBy("page_id", "table_id")
    rows = rows.withColumn("_t", F.min("table_idx").over(first)).filter(F.col("table_idx") == F.col("_t"))
    rows = rows.withColumn("_n", F.size(F.collect_set("table_id").over(Window.partitionBy("page_id"))))
    rows = rows.filter(F.col("_n") == 2)
    out = rows.filter(F.col("row_idx") > 0).select(
        "page_id", "game_date",
        F.when(F.col("table_id") == "standings_e", "East").otherwise("West").alias("conference"),
        F.col("row_idx").alias("seq"), P.cell(1).alias("team"),
        *[P.cell_named(h).alias(k) for k, h in STANDING_FIELDS.items()],
    )
    lacking = tables.select("page_id", "url").distinct().join(rows, "page_id", "left_anti").select(
        "page_id", "url", F.lit("lacks_a_conference").alias("reason")
    )
    return out, lacking


DRAFT_GROUPS = {"Totals": "TOTALS_", "Shooting": "SHOOTING_", "Per Game": "PER_GAME_", "Advanced": "ADVANCED_"}
DRAFT_RENAMES = {"Pk": "PICK", "Tm": "TEAM", "Player": "PLAYER", "College": "COLLEGE", "Yrs": "YEARS"}


def draft_class(raw: DataFrame) -> DataFrame:
    """Drafted players of each draft page, grouped headers prefixed."""
    pages, newest = _landings(raw, "draft")
    rows = P.extract_tables(pages, keep=("page_id", "season"), table_filter={"positions": [1]}, newest=newest)
    top = F.coalesce(F.col("top"), F.array_repeat(F.lit(""), F.size("header")))

    def name(t, h):
        prefixed = None
        for group, prefix in DRAFT_GROUPS.items():
            cond = t == group
            prefixed = F.when(cond, F.concat(F.lit(prefix), h)) if prefixed is None else prefixed.when(
                cond, F.concat(F.lit(prefix), h)
            )
        renamed = None
        for k, v in DRAFT_RENAMES.items():
            renamed = F.when(h == k, F.lit(v)) if renamed is None else renamed.when(h == k, F.lit(v))
        return prefixed.otherwise(renamed.otherwise(h))

    rows = rows.withColumn("names", F.zip_with(top, F.col("header"), name))
    player = F.get(F.col("cells"), F.array_position("names", "PLAYER").cast("int") - 1)
    rows = rows.withColumn("player", F.when(player != "", player))
    rows = rows.filter(
        F.col("player").isNotNull() & (F.col("player") != "Player") & ~P.cell(1).rlike(r"^Round [0-9]+\z")
    )
    z = F.posexplode(F.arrays_zip(F.col("names").alias("h"), F.col("cells").alias("c")))
    out = rows.select("page_id", "season", F.col("row_idx").alias("seq"), "player", z.alias("p0", "x"))
    out = out.filter((F.col("p0") > 0) & ~F.col("x.h").eqNullSafe(F.lit("PLAYER"))).select(
        "page_id", "season", "seq", "player", (F.col("p0") + 1).cast("int").alias("pos"),
        F.col("x.h").alias("stat"), F.when(F.col("x.c") != "", F.col("x.c")).alias("value"),
    )
    return out


# ---------------------------------------------------------------- injuries
INJURY_RE = r"(?s)^([^(]*)\(([^)]*)\)(.*)\z"


def injury_rows(pages: DataFrame, codes: DataFrame, keep=("page_id",), stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parsed injury rows of the given report pages, and rejected rows; ``stored`` parses once for both."""
    keep = list(keep)
    rows = _first_table(pages, keep, {"positions": [1]})
    player = P.cell_named("Player")
    rows = rows.filter(~player.eqNullSafe(F.lit("Player")))
    rows = rows.withColumn("seq", F.row_number().over(_by_page()).cast("int"))
    desc = P.cell_named("Description")
    lookup = codes.select(F.col("name").alias("_name"), F.col("code").alias("team"))
    parsed = rows.select(
        *keep, "seq", player.alias("player"), F.upper(P.cell_named("Team")).alias("_name"),
        C.parse_weekday_date(P.cell_named("Update")).alias("date"),
        desc.rlike(INJURY_RE).alias("_ok"),
        F.trim(F.regexp_extract(desc, INJURY_RE, 1)).alias("status"),
        F.trim(F.regexp_extract(desc, INJURY_RE, 2)).alias("injury"),
        F.trim(F.regexp_replace(F.regexp_extract(desc, INJURY_RE, 3), r"^\s*-", "")).alias("description"),
    ).join(lookup, "_name", "left")
    reason = F.when(F.col("team").isNull(), "unknown_team").when(~F.coalesce(F.col("_ok"), F.lit(False)), "no_brackets")
    parsed = parsed.withColumn("reason", reason)
    if stored:
        parsed = checkpointed(parsed)
    good = parsed.filter(F.col("reason").isNull()).select(
        *keep, "seq", "player", "team", "date", "status", "injury", "description"
    )
    bad = parsed.filter(F.col("reason").isNotNull()).select(*keep, "seq", "player", "_name", "reason")
    return good, bad


def injury_report(raw: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current injury report: the newest usable injuries landing."""
    usable = raw.filter((F.col("kind") == "injuries") & P.is_usable())
    newest = usable.agg(F.max("src_ord").alias("src_ord"))
    page = usable.join(newest, "src_ord", "left_semi")
    good, bad = injury_rows(page, codes, stored=True)
    return good.drop("page_id"), bad


# ------------------------------------------------------------- game pages
def day_index_links(raw: DataFrame) -> DataFrame:
    """Anchors inside tables of class teams on usable day indexes.

    Columns: game_date, page_ord (src_ord), ord, href.
    """
    pages = raw.filter((F.col("kind") == "day_index") & P.is_usable() & F.col("game_date").isNotNull())
    a = P.extract_elements(pages, ["a"], keep=("page_id", "game_date", "src_ord"), require_attrs=("href",))
    a = a.filter(F.col("lineage").rlike(r"(^|>)table[#.]([^>]*\.)?teams(\.[^>]*)?(>|\z)"))
    return a.select("game_date", F.col("src_ord").alias("page_ord"), "ord", F.col("attrs")["href"].alias("href"))


def first_game_link(games: DataFrame, links: DataFrame, team_a: str, team_b: str, date_col: str) -> DataFrame:
    """Per game, the first index link with 'boxscores' and either team code.

    An href contains a code exactly when one of its windows of the code's length
    equals it (all lengths that occur are looked at), so links are exploded into (date, window) keys and meet the
    games on (date, code) by an equi-join.  Each game only meets links that
    name one of its teams, never every link of its day, and the first one
    in (page order, link order) wins.
    """
    l = links.filter(F.col("href").contains("boxscores"))
    both = games.select(F.explode(F.array(team_a, team_b)).alias("code"))
    lengths = [r.n for r in both.filter("code <> ''").select(F.length("code").alias("n")).distinct().collect()]

    def windows_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("href") - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring("href", i, size))

    windows = F.array_distinct(F.flatten(F.array(*[windows_of(n) for n in lengths] or [F.array(F.lit(""))])))
    keyed = l.select("game_date", "page_ord", "ord", "href", F.explode(windows).alias("code"))
    keys = list(games.columns)
    g = [f"_g_{k}" for k in keys]
    sides = games.select(
        *[F.col(k).alias(a) for k, a in zip(keys, g)],
        F.explode(F.array_distinct(F.array(F.col(team_a), F.col(team_b)))).alias("_code"),
    )
    hits = sides.join(keyed, (F.col(f"_g_{date_col}") == F.col("game_date")) & (F.col("_code") == F.col("code")))
    best = hits.groupBy(*g).agg(F.min_by(F.col("href"), F.struct("page_ord", "ord")).alias("suffix"))
    cond = [games[k].eqNullSafe(best[a]) for k, a in zip(keys, g)]
    return games.join(best, cond, "left").select(*[games[k] for k in keys], best["suffix"])


def resolve_game_pages(feed: DataFrame, codes: DataFrame, raw: DataFrame) -> DataFrame:
    """Each scheduled game's link on that day's game index."""
    games = S.scheduled_games(feed, codes).select("home_team", "away_team", "date").distinct()
    out = first_game_link(games, day_index_links(raw), "home_team", "away_team", "date")
    return out.select("home_team", "away_team", "date", "suffix")


def _file_name(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/?#]*)([?#].*)?\z", 1)


def box_score_for_game(raw: DataFrame, requests: DataFrame, period: str = "GAME",
                       stat_type: str = "BASIC") -> tuple[DataFrame, DataFrame]:
    """Box score rows for requested games (date, team1, team2) via the day index."""
    check_box_args(period, stat_type)
    req = requests.select("date", "team1", "team2").distinct()
    linked = first_game_link(req, day_index_links(raw), "team1", "team2", "date")
    boxes = P.latest_pages(raw, ["box_score"])
    ends = boxes.select("page_id", "url", "src_ord", _file_name(F.col("url")).alias("_f"))
    cand = linked.filter(F.col("suffix").isNotNull()).withColumn("_f", _file_name(F.col("suffix")))
    m = cand.join(ends, "_f").filter(F.col("url").endswith(F.col("suffix")))
    m = m.groupBy("date", "team1", "team2").agg(
        F.max_by("page_id", "src_ord").alias("page_id"), F.max("src_ord").alias("src_ord")
    )
    chosen = m.select("src_ord").distinct()
    rows = box_score_rows(P.usable_pages(raw, ["box_score"]), period, stat_type, newest=chosen)
    rows = rows.join(m.drop("src_ord"), "page_id").filter(
        (F.col("team") == F.col("team1")) | (F.col("team") == F.col("team2"))
    )
    out = P.cells_long(rows, ["date", "team1", "team2", "team", "seq", "player"], skip_first=1)
    missing = req.join(m, ["date", "team1", "team2"], "left_anti").withColumn("reason", F.lit("no_page"))
    return out, missing


def game_page_coverage(feed: DataFrame, codes: DataFrame, raw: DataFrame) -> DataFrame:
    """Which game pages of each scheduled game have landed in usable form."""
    games = S.scheduled_games(feed, codes).select("home_team", "away_team", "date").distinct()
    kinds = ["shot_chart", "box_score", "pbp"]
    per = (
        raw.filter(F.col("kind").isin(kinds))
        .groupBy(F.col("team").alias("home_team"), F.col("game_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("landings"),
            *[F.bool_or((F.col("kind") == k) & P.is_usable()).alias(f"has_{k}") for k in kinds],
        )
    )
    out = games.join(per, ["home_team", "date"], "left")
    return out.select(
        "home_team", "away_team", "date",
        *[F.coalesce(F.col(f"has_{k}"), F.lit(False)).alias(f"has_{k}") for k in kinds],
        F.coalesce(F.col("landings"), F.lit(0)).cast("long").alias("landings"),
    )


def reconcile_roster_names(raw: DataFrame) -> DataFrame:
    """Box-score names with special characters replaced by the roster spelling."""
    boxes, newest = _landings(raw, "box_score")
    rows = box_score_rows(boxes, "GAME", "BASIC", newest).select(
        "page_id", "team", "season", "seq", F.col("player").alias("player_raw")
    )
    roster = S.roster_rows(S.season_pages(raw), S.TEAM_SEASON).filter(F.col("player").isNotNull()).select(
        "team", "season", F.col("row_idx").alias("rseq"), F.col("player").alias("candidate")
    )
    names = MT.reconcile_names(rows, roster, ["team", "season"], "player_raw", "rseq")
    return names.select("page_id", "team", "seq", "player_raw", "player")

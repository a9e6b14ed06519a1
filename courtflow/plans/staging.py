"""Staging jobs: raw documents, team file and landed pages to staged tables.

Each job returns a ``Staged`` bundle: the rows to store, the rejects it
reports and its read/removed/written counts as a one-row DataFrame.
Nothing is collected; counting happens when the caller writes or shows them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators.merge import first_per_key, number_rows
from courtflow.sources import pages as P

# Game labels of exhibition games, which are not staged (exact, case-sensitive).
EXCLUDED_LABELS = [
    "Preseason",
    "Rising Stars Semifinal",
    "Rising Stars Championship",
    "All-Star Semifinal",
    "All-Star Championship",
]
ROSTER_FIELDS = ["number", "player", "pos", "height", "weight", "birth_date", "nationality", "experience", "college"]


@dataclass
class Staged:
    rows: DataFrame
    rejects: DataFrame | None = None
    metrics: DataFrame | None = None


def _metrics(job: str, read: DataFrame, written: DataFrame) -> DataFrame:
    """One row (job, read, removed, written); removed = read - written."""
    both = read.select(F.lit(1).alias("r"), F.lit(0).alias("w")).unionByName(
        written.select(F.lit(0).alias("r"), F.lit(1).alias("w"))
    )
    return both.agg(
        F.lit(job).alias("job"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("read"),
        F.coalesce(F.sum("r") - F.sum("w"), F.lit(0)).cast("long").alias("removed"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("written"),
    )


def _counted(job: str, read: Observation, written: Observation) -> DataFrame:
    """The same row from the counts ``rows`` that two observed frames left while they were computed."""
    r, w = read.get["rows"], written.get["rows"]
    schema = "job string, read bigint, removed bigint, written bigint"
    return SparkSession.getActiveSession().createDataFrame([(job, r, r - w, w)], schema)


def _observed(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, and where their number can be read once they have been computed."""
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _filter_metrics(job: str, rows: DataFrame, kept: Column) -> DataFrame:
    """The same row for a job that keeps the ``rows`` for which ``kept`` holds, in one pass over them."""
    good = F.coalesce(kept, F.lit(False))
    return rows.agg(
        F.lit(job).alias("job"),
        F.count(F.lit(1)).alias("read"),
        F.count_if(~good).alias("removed"),
        F.count_if(good).alias("written"),
    )


# ------------------------------------------------------------------- schedule
def schedule_entries(feed: DataFrame, scores: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every game entry of every parseable document, and the unparseable ones.

    Entries keep their document (``doc_id``, ``fetched_at``) and position
    (``date_pos``, ``game_pos``).  Payloads are read as VARIANT so that an
    absent key (SQL NULL) and an explicit JSON null (``is_variant_null``)
    stay different.  ``scores`` adds both sides' points, NULL unless whole numbers,
    and the document's league.
    """
    docs = feed.select("doc_id", "fetched_at", F.try_parse_json("payload").alias("v"))
    of_doc = [F.try_variant_get("v", "$.meta.league", "string").alias("league")] if scores else []
    bad = docs.filter(F.col("v").isNull()).select("doc_id", F.lit("unparseable").alias("reason"))
    dates = docs.filter(F.col("v").isNotNull()).select(
        "doc_id",
        "fetched_at",
        *of_doc,
        F.posexplode_outer(F.try_variant_get("v", "$.leagueSchedule.gameDates", "array<variant>")).alias(
            "date_pos", "gd"
        ),
    )
    games = dates.filter(F.col("gd").isNotNull()).select(
        "doc_id",
        "fetched_at",
        "date_pos",
        *["league"] * len(of_doc),
        F.posexplode(F.try_variant_get("gd", "$.games", "array<variant>")).alias("game_pos", "g"),
    )

    def text(path):
        return F.try_variant_get("g", path, "string")

    def raw(path):
        return F.try_variant_get("g", path, "variant")

    def venue(path):
        # Absent key: ''; explicit null: NULL; else the text as is.
        return F.when(raw(path).isNull(), F.lit("")).when(F.is_variant_null(raw(path)), F.lit(None)).otherwise(
            text(path)
        )

    def points(side):
        return F.when(text(f"$.{side}.score").rlike(r"^[0-9]+\z"), text(f"$.{side}.score").try_cast("int"))

    more = [points("homeTeam").alias("home_points"), points("awayTeam").alias("away_points"), "league"] if scores else []
    label_raw = raw("$.gameLabel")
    entries = games.select(
        "doc_id",
        "fetched_at",
        "date_pos",
        "game_pos",
        text("$.homeTeam.teamName").alias("home_name"),
        text("$.awayTeam.teamName").alias("away_name"),
        text("$.gameDateEst").alias("game_date_est"),
        venue("$.arenaName").alias("arena"),
        venue("$.arenaCity").alias("city"),
        venue("$.arenaState").alias("state"),
        F.when(label_raw.isNull(), F.lit("absent"))
        .when(F.is_variant_null(label_raw), F.lit("null"))
        .otherwise(F.lit("value"))
        .alias("label_kind"),
        text("$.gameLabel").alias("label"),
        *more,
    )
    return entries, bad


# The same staging in plain SQL (DuckDB JSON functions) over schedule_feed and
# team_codes: absent keys are SQL NULL, explicit nulls have JSON type NULL.
STAGE_SCHEDULE_SQL = """
WITH docs AS (
  SELECT doc_id, fetched_at, payload::JSON AS j FROM schedule_feed WHERE json_valid(payload)),
dates AS (
  SELECT doc_id, fetched_at, j, unnest(range(CAST(coalesce(json_array_length(j, '$.leagueSchedule.gameDates'), 0) AS BIGINT))) AS date_pos
  FROM docs),
games AS (
  SELECT doc_id, fetched_at, date_pos,
         unnest(range(CAST(coalesce(json_array_length(j, '$.leagueSchedule.gameDates[' || date_pos || '].games'), 0) AS BIGINT))) AS game_pos,
         j
  FROM dates),
entries AS (
  SELECT doc_id, fetched_at, date_pos, game_pos,
         json_extract(j, '$.leagueSchedule.gameDates[' || date_pos || '].games[' || game_pos || ']') AS g
  FROM games),
fields AS (
  SELECT doc_id, fetched_at, date_pos, game_pos,
         g->>'$.homeTeam.teamName' AS home_name, g->>'$.awayTeam.teamName' AS away_name,
         g->>'$.gameDateEst' AS game_date_est,
         CASE WHEN json_extract(g, '$.arenaName') IS NULL THEN ''
              WHEN json_type(g, '$.arenaName') = 'NULL' THEN NULL ELSE g->>'$.arenaName' END AS arena,
         CASE WHEN json_extract(g, '$.arenaCity') IS NULL THEN ''
              WHEN json_type(g, '$.arenaCity') = 'NULL' THEN NULL ELSE g->>'$.arenaCity' END AS city,
         CASE WHEN json_extract(g, '$.arenaState') IS NULL THEN ''
              WHEN json_type(g, '$.arenaState') = 'NULL' THEN NULL ELSE g->>'$.arenaState' END AS state,
         CASE WHEN json_extract(g, '$.gameLabel') IS NULL THEN 'absent'
              WHEN json_type(g, '$.gameLabel') = 'NULL' THEN 'null' ELSE 'value' END AS label_kind,
         g->>'$.gameLabel' AS label
  FROM entries),
kept AS (
  SELECT * FROM fields
  WHERE NOT (label_kind = 'value' AND label IN ('Preseason', 'Rising Stars Semifinal',
             'Rising Stars Championship', 'All-Star Semifinal', 'All-Star Championship'))),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY home_name, away_name, game_date_est
                               ORDER BY fetched_at DESC, doc_id DESC, date_pos, game_pos) AS rn
  FROM kept)
SELECT h.code AS home_team, a.code AS away_team, try_cast(substr(game_date_est, 1, 10) AS DATE) AS date,
       arena, city, state,
       CASE WHEN label_kind = 'null' THEN NULL
            WHEN label_kind = 'absent' OR label = '' THEN 'Regular Season' ELSE label END AS game_type,
       row_number() OVER (ORDER BY fetched_at, doc_id, date_pos, game_pos) - 1 AS src_ord
FROM latest
LEFT JOIN team_codes h ON h.name = latest.home_name
LEFT JOIN team_codes a ON a.name = latest.away_name
WHERE rn = 1
"""

def is_exhibition() -> Column:
    """An entry whose label is one of the exhibition labels (exactly)."""
    return (F.col("label_kind") == "value") & F.col("label").isin(EXCLUDED_LABELS)


def stage_schedule(feed: DataFrame, codes: DataFrame, numbered: bool = True, scores: bool = False) -> Staged:
    """Feed documents to staged games (see module doc of ``plans.warehouse``).

    Entries with an exhibition label are dropped (absent or null labels are
    kept); then a game key (home name, away name, date text) republished in
    several documents counts once: the entry of the latest document by
    (fetched_at, doc_id), its first occurrence there.  ``numbered`` adds
    ``src_ord`` (0-based feed order); otherwise rows carry ``entry_ord``, the
    same order as a struct, which costs no numbering pass.  ``scores`` adds
    home_points, away_points and league to rows that are not numbered.
    """
    entries, bad = schedule_entries(feed, scores)
    counted, read = _observed(entries) if numbered else (entries, None)
    more = ["home_points", "away_points", "league"] if scores else []
    keyed = counted.withColumn(
        "_rank",
        F.struct(
            (-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("a"),
            (-F.col("doc_id")).alias("b"),
            F.col("date_pos").alias("c"),
            F.col("game_pos").alias("d"),
        ),
    )
    key = ["home_name", "away_name", "game_date_est"]
    kept = first_per_key(keyed.filter(~is_exhibition()), key, "_rank")
    once, written = _observed(kept) if numbered else (kept, None)
    game_type = (
        F.when(F.col("label_kind") == "null", F.lit(None).cast("string"))
        .when((F.col("label_kind") == "absent") | (F.col("label") == ""), F.lit("Regular Season"))
        .otherwise(F.col("label"))
    )
    home = codes.select(F.col("name").alias("home_name"), F.col("code").alias("home_team"))
    away = codes.select(F.col("name").alias("away_name"), F.col("code").alias("away_team"))
    staged = (
        once.join(home, "home_name", "left")
        .join(away, "away_name", "left")
        .select(
            "home_team",
            "away_team",
            C.parse_iso_day("game_date_est").alias("date"),
            "arena",
            "city",
            "state",
            game_type.alias("game_type"),
            "fetched_at",
            "doc_id",
            "date_pos",
            "game_pos",
            *more,
        )
    )
    if numbered:
        staged = number_rows(staged, ["fetched_at", "doc_id", "date_pos", "game_pos"], "src_ord", -1)
        staged = staged.select("home_team", "away_team", "date", "arena", "city", "state", "game_type", "src_ord")
        metrics = _counted("stage_schedule", read, written)
    else:
        # Feed order of the entry, unique without numbering the rows.
        staged = staged.select(
            "home_team", "away_team", "date", "arena", "city", "state", "game_type",
            F.struct("fetched_at", "doc_id", "date_pos", "game_pos").alias("entry_ord"),
            *more,
        )
        metrics = _metrics("stage_schedule", entries, kept)
    return Staged(staged, bad, metrics)


# The same report in plain SQL (DuckDB JSON functions) over the feed and lookup.
TEAM_CODE_MISSES_SQL = """
WITH docs AS (SELECT doc_id, payload::JSON AS j FROM schedule_feed WHERE json_valid(payload)),
games AS (
  SELECT row_number() OVER () AS e, g
  FROM (SELECT unnest(json_extract(j, '$.leagueSchedule.gameDates[*].games[*]')) AS g FROM docs)),
names AS (
  SELECT e, g->>'$.homeTeam.teamName' AS team_name FROM games
  UNION
  SELECT e, g->>'$.awayTeam.teamName' AS team_name FROM games)
SELECT team_name, count(*) AS entries
FROM names
WHERE team_name IS NULL OR team_name NOT IN (SELECT name FROM team_codes)
GROUP BY team_name
"""


def team_code_misses(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Feed team names with no exact match in the lookup, with entry counts."""
    entries, _ = schedule_entries(feed)
    names = entries.select(
        F.monotonically_increasing_id().alias("_e"),
        F.array_distinct(F.array(F.col("home_name"), F.col("away_name"))).alias("names"),
    ).select("_e", F.explode("names").alias("team_name"))
    missing = names.join(codes.select(F.col("name").alias("team_name")), "team_name", "left_anti")
    return missing.groupBy("team_name").agg(F.count(F.lit(1)).alias("entries"))


# ---------------------------------------------------------------------- teams
# The same split in plain SQL over a team_lines table.
STAGE_TEAMS_SQL = """
SELECT line_no, split_part(line, ';', 1) AS column1, split_part(line, ';', 2) AS column2,
       split_part(line, ';', 3) AS column3, split_part(line, ';', 4) AS column4
FROM team_lines
WHERE line IS NOT NULL AND trim(line) <> ''
  AND length(line) - length(replace(line, ';', '')) = 3
"""
CLEAN_TEAMS_SQL = """
SELECT split_part(line, ';', 1) AS teamname, split_part(line, ';', 2) AS teamabv,
       split_part(line, ';', 3) AS conference, split_part(line, ';', 4) AS division
FROM team_lines
WHERE line IS NOT NULL AND trim(line) <> ''
  AND length(line) - length(replace(line, ';', '')) = 3
"""


def stage_teams(lines: DataFrame) -> Staged:
    """Headerless ``name;code;conference;division`` lines to four text columns.

    Text is kept byte for byte.  Blank lines give nothing; lines with another
    field count (a trailing ';' makes five) are rejected.
    """
    parts = lines.select("line_no", "line", F.split(F.col("line"), ";", -1).alias("f"))
    blank = F.trim(F.col("line")) == ""
    nonblank = parts.filter(F.col("line").isNotNull() & ~blank)
    good = nonblank.filter(F.size("f") == 4).select(
        "line_no", *[F.get(F.col("f"), i).alias(f"column{i + 1}") for i in range(4)]
    )
    rejects = nonblank.filter(F.size("f") != 4).select(
        "line_no", "line", F.format_string("fields_%d", F.size("f")).alias("reason")
    )
    metrics = _filter_metrics("stage_teams", nonblank, F.size("f") == 4)
    return Staged(good, rejects, metrics)


def listed_teams(lines: DataFrame) -> DataFrame:
    """Distinct team codes (field 2) of the four-field team lines."""
    return stage_teams(lines).rows.select(F.col("column2").alias("team")).distinct()


# -------------------------------------------------------------------- rosters
TEAM_SEASON = ("team", "season")


def season_pages(raw: DataFrame) -> DataFrame:
    """Usable landings of team pages that say whose and which season's they are."""
    return P.usable_pages(raw, ["team"]).filter(F.col("team").isNotNull() & F.col("season").isNotNull())


def roster_tables(pages: DataFrame, newest: P.Newest = None, links: bool = False, markers: bool = False) -> DataFrame:
    """Rows of table#roster of the given team pages."""
    keep = ("page_id", "team", "season", "src_ord")
    wanted = {"ids": ["roster"], "first": True, "links": links}
    return P.extract_tables(pages, keep=keep, table_filter=wanted, newest=newest, markers=markers)


def roster_fields(tables: DataFrame) -> DataFrame:
    """Data rows of roster tables with named fields; repeated header rows are dropped.

    Columns: page_id, team, season, src_ord, row_idx, named fields, and player_url,
    the link in the Player cell as written, where the tables have links.
    """
    rows = tables.filter(F.col("cells") != F.col("header"))
    fields = [P.cell(i + 1).alias(n) for i, n in enumerate(ROSTER_FIELDS)]
    if "links" in tables.columns:
        fields.append(F.get("links", 1).alias("player_url"))
    return rows.select("page_id", "team", "season", "src_ord", "row_idx", *fields)


def roster_rows(pages: DataFrame, newest: P.Newest = None, links: bool = False) -> DataFrame:
    """Roster rows of the given team pages (see ``roster_fields``)."""
    return roster_fields(roster_tables(pages, newest, links))


def shape_roster(rows: DataFrame) -> DataFrame:
    """Typed roster rows: birth date as a date, nationality upper-cased."""
    return rows.select(
        *[c for c in rows.columns if c not in ROSTER_FIELDS],
        "number",
        "player",
        "pos",
        "height",
        "weight",
        C.parse_long_date("birth_date").alias("birth_date"),
        F.upper(F.coalesce(F.col("nationality"), F.lit(""))).alias("nationality"),
        "experience",
        "college",
    )


def listed_rosters(raw: DataFrame, teams: DataFrame, season: int | None = None, links: bool = False) -> tuple[DataFrame, DataFrame]:
    """Roster rows of the ``teams`` (all seasons by default), and the teams that have a landed page."""
    landings = season_pages(raw)
    if season is not None:
        landings = landings.filter(F.col("season") == season)
    tables = roster_tables(landings, TEAM_SEASON, links, markers=True).join(teams, "team", "left_semi")
    return roster_fields(tables), tables.select("team").distinct()


def stage_rosters(raw: DataFrame, lines: DataFrame, season: int | None = None) -> Staged:
    """Every listed team's roster for a season (all seasons by default)."""
    teams = listed_teams(lines)
    rows, have = listed_rosters(raw, teams, season)
    rows, read = _observed(rows)
    kept, written = _observed(rows.filter(F.col("player").isNotNull()))
    staged = number_rows(shape_roster(kept), ["src_ord", "row_idx"], "_ord", -1)
    staged = staged.select(*ROSTER_FIELDS, "team", "season", F.col("_ord").alias("src_ord"))
    rejects = teams.join(have, "team", "left_anti").select(
        "team", F.lit(season).cast("int").alias("season"), F.lit("no_usable_page").alias("reason")
    )
    metrics = _counted("stage_rosters", read, written)
    return Staged(staged, rejects, metrics)


# ---------------------------------------------------------------------- shots
SHOT_COLUMNS = ["x", "y", "quarter", "time_remaining", "player", "make_miss", "value", "distance"]


def shot_markers(pages: DataFrame, keep=("page_id",), newest: P.Newest = None) -> DataFrame:
    """One row per shot marker of the given chart pages (see ``marker_fields``)."""
    return marker_fields(P.extract_elements(pages, ["div"], keep=keep, require_attrs=("style", "tip"), newest=newest), keep)


def marker_fields(divs: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per shot marker (a div with style and tip inside div#shots-CODE).

    Columns: ``keep``, seq (1-based among the page's markers), team, x, y and
    the six tooltip fields (NULL when the tooltip does not match).
    """
    team = F.regexp_extract("lineage", r".*(?:^|>)div#shots-([^>.]+)", 1)
    divs = divs.withColumn("chart_team", team).filter(F.col("chart_team") != "")
    divs = divs.withColumn("seq", F.row_number().over(_by_page(keep)).cast("int"))
    tip = F.col("attrs")["tip"]
    style = F.col("attrs")["style"]
    fields = C.shot_fields(tip)
    return divs.select(
        *keep,
        "seq",
        F.col("chart_team").alias("team"),
        C.shot_x(style).alias("x"),
        C.shot_y(style).alias("y"),
        *[fields[k].alias(k) for k in SHOT_COLUMNS[2:]],
    )


def _by_page(keep):
    from pyspark.sql import Window

    return Window.partitionBy("page_id").orderBy("ord")


def scheduled_games(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Staged games with both team codes, in feed order (``entry_ord``)."""
    games = stage_schedule(feed, codes, numbered=False).rows
    return games.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())


GAME_PAGE = ("home_team", "date")


def game_pages(raw: DataFrame, kind: str) -> DataFrame:
    """Usable landings of a kind of game page, keyed by the game: its home team and date."""
    pages = P.usable_pages(raw, [kind]).filter(F.col("team").isNotNull() & F.col("game_date").isNotNull())
    return pages.withColumnsRenamed({"team": "home_team", "game_date": "date"})


def _ordered_games(games: DataFrame) -> DataFrame:
    order = "src_ord" if "src_ord" in games.columns else "entry_ord"
    return games.select("home_team", "away_team", "date", F.col(order).alias("game_ord"))


def game_shots(games: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shot markers of both teams of each game, and the games (home_team, date) with a landed chart.

    Chart landings are parsed where they lie, once each (not once per game), and
    the newest of each game counts; only its markers are joined to the games, so
    no HTML is shuffled to reach its game.
    """
    keep = ("page_id", *GAME_PAGE)
    divs = P.extract_elements(
        game_pages(raw, "shot_chart"), ["div"], keep=keep, require_attrs=("style", "tip"), newest=GAME_PAGE, markers=True
    )
    shots = marker_fields(divs, keep).join(_ordered_games(games), [*GAME_PAGE])
    shots = shots.filter((F.col("team") == F.col("home_team")) | (F.col("team") == F.col("away_team")))
    return shots, divs.select(*GAME_PAGE).distinct()


def stage_shots(feed: DataFrame, codes: DataFrame, raw: DataFrame, games: DataFrame | None = None) -> Staged:
    """Shots of all scheduled games, tagged with game and shooting team.

    Shots whose tooltip does not match are dropped and counted.
    """
    games = games if games is not None else scheduled_games(feed, codes)
    shots, landed = game_shots(games, raw)
    shots, read = _observed(shots)
    kept, written = _observed(shots.filter(F.col("quarter").isNotNull()))
    staged = number_rows(kept, ["game_ord", "seq"], "src_ord", -1).select(
        *SHOT_COLUMNS,
        "home_team",
        "away_team",
        F.col("team").alias("playerteam"),
        "date",
        "src_ord",
    )
    without = games.join(landed, [*GAME_PAGE], "left_anti")
    rejects = without.select("home_team", "away_team", "date", F.lit("no_usable_page").alias("reason"))
    metrics = _counted("stage_shots", read, written)
    return Staged(staged, rejects, metrics)


# ---------------------------------------------------------------------- plays
SCORE_RE = r"^([0-9]+)-([0-9]+)\z"
PLAY_COLUMNS = ["quarter", "period", "time_remaining", "home_action", "away_action", "home_score", "away_score"]


def play_rows(pages: DataFrame, keep=("page_id",), swap: bool = False, newest: P.Newest = None) -> DataFrame:
    """Plays of table#pbp with the period carried down (see ``play_by_play``)."""
    from pyspark.sql import Window

    keep = list(keep)
    rows = P.extract_tables(pages, keep=keep, table_filter={"ids": ["pbp"], "first": True}, newest=newest)
    c1 = P.cell(1)
    marker = (
        F.when(c1.isin("2nd Q", "3rd Q", "4th Q"), F.substring(c1, 1, 1))
        .when(c1.contains("OT"), F.concat(F.substring(c1, 1, 1), F.lit("OT")))
    )
    w = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("quarter", F.coalesce(F.last(marker, ignorenulls=True).over(w), F.lit("1")))
    score = P.cell(4)
    a = F.regexp_extract(score, SCORE_RE, 1).try_cast("int")
    b = F.regexp_extract(score, SCORE_RE, 2).try_cast("int")
    kept = rows.filter(score.rlike(SCORE_RE) & a.isNotNull() & b.isNotNull())
    left, right = P.cell(2), P.cell(6)
    home_action, away_action = (right, left) if swap else (left, right)
    home_score, away_score = (b, a) if swap else (a, b)
    q = F.col("quarter")
    period = F.when(q.endswith("OT"), F.lit(4) + F.substring(q, 1, 1).try_cast("int")).otherwise(q.try_cast("int"))
    return kept.select(
        *keep,
        "row_idx",
        "quarter",
        period.cast("int").alias("period"),
        P.cell(1).alias("time_remaining"),
        home_action.alias("home_action"),
        away_action.alias("away_action"),
        home_score.alias("home_score"),
        away_score.alias("away_score"),
    )


def game_plays(games: DataFrame, raw: DataFrame) -> DataFrame:
    """Plays of each game in page order (``row_idx``)."""
    plays = play_rows(game_pages(raw, "pbp"), keep=("page_id", *GAME_PAGE), newest=GAME_PAGE)
    return plays.join(_ordered_games(games), [*GAME_PAGE])


def stage_plays(feed: DataFrame, codes: DataFrame, raw: DataFrame, games: DataFrame | None = None) -> Staged:
    """Play-by-play of every scheduled game with acting team."""
    games = games if games is not None else scheduled_games(feed, codes)
    joined = game_plays(games, raw)
    team = F.when(F.col("home_action").isNotNull(), F.col("home_team")).otherwise(F.col("away_team"))
    staged = number_rows(joined.withColumn("team", team), ["game_ord", "row_idx"], "src_ord", -1)
    staged = staged.select(
        "quarter", "period", "time_remaining", "home_action", "away_action", "home_score", "away_score",
        "date", "team", "src_ord",
    )
    return Staged(staged)

"""Player lookups by typed name: resolve, find the page, extract its rows.

A request goes through the fuzzy catalogue match, then the page walk of the
matched catalogue name, then the page extraction job of the wanted page.
Only catalogue names some request matched are walked, and only their pages
are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.operators import matching as MT
from courtflow.plans import extract as E
from courtflow.session import checkpointed
from courtflow.sources import pages as P

SUB_PAGE = r"/([^/]+)/players/([a-z])/([a-z]+[0-9]{2})/(gamelog|splits)/([0-9]{4})"


def resolve_catalogue_pages(raw: DataFrame, catalogue: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each catalogue player's landed page (see ``matching.resolve_player_pages``).

    Columns: ord, name, league, rank, page_id, path, heading.
    """
    names = checkpointed(E.landed_names(raw))
    return MT.resolve_player_pages(catalogue, aliases, names.select("page_id", "url"), names.filter("name IS NOT NULL").drop("url"))


def _resolved_requests(requests, catalogue, aliases, raw) -> DataFrame:
    """(request_id, name, match, match_ord, league, page_id, path) per request."""
    matched = MT.fuzzy_match_names(requests, catalogue).filter(F.col("match_ord").isNotNull())
    wanted = catalogue.join(matched.select(F.col("match_ord").alias("ord")).distinct(), "ord", "left_semi")
    resolved = resolve_catalogue_pages(raw, wanted, aliases)
    return matched.join(
        resolved.select(F.col("ord").alias("match_ord"), "league", "page_id", "path"), "match_ord"
    )


def player_stats_by_name(requests, catalogue, aliases, raw, stat_type: str = "PER_GAME",
                         playoffs: bool = False, career: bool = False) -> DataFrame:
    """Season (or career) stat rows of each request's resolved player page."""
    req = _resolved_requests(requests, catalogue, aliases, raw)
    rows, _ = E.player_stats(raw, stat_type, playoffs, career, chosen=req)
    return req.select("request_id", "name", "match", "page_id").join(rows.drop("name"), "page_id")


def _sub_pages(raw: DataFrame, req: DataFrame, kind: str, season) -> DataFrame:
    """Landed sub-pages (game logs or splits) of the resolved players."""
    keyed = P.usable_pages(raw, [kind]).groupBy("url").agg(F.max_by("page_id", "src_ord").alias("page_id")).select(
        "page_id",
        F.regexp_extract("url", SUB_PAGE, 1).alias("league"),
        F.concat(F.lit("/players/"), F.regexp_extract("url", SUB_PAGE, 2), F.lit("/"),
                 F.regexp_extract("url", SUB_PAGE, 3), F.lit(".html")).alias("path"),
        F.regexp_extract("url", SUB_PAGE, 5).try_cast("int").alias("page_season"),
    )
    if season is not None:
        keyed = keyed.filter(F.col("page_season") == season)
    return req.select("request_id", "name", "match", "league", "path").join(keyed, ["league", "path"])


def game_logs_by_name(requests, catalogue, aliases, raw, season: int | None = None,
                      playoffs: bool = False) -> DataFrame:
    """Game log rows of each request's resolved player (all seasons by default)."""
    req = _resolved_requests(requests, catalogue, aliases, raw)
    link = _sub_pages(raw, req, "game_log", season)
    rows = E.game_logs(raw, playoffs, chosen=link)
    return link.select("request_id", "name", "match", "page_id").join(rows, "page_id")


def player_splits_by_name(requests, catalogue, aliases, raw, season: int | None = None,
                          stat_type: str = "PER_GAME") -> DataFrame:
    """One stat group of splits of each request's resolved player."""
    req = _resolved_requests(requests, catalogue, aliases, raw)
    link = _sub_pages(raw, req, "splits", season)
    rows = E.player_splits(raw, stat_type, chosen=link)
    return link.select("request_id", "name", "match", "page_id").join(rows, "page_id")

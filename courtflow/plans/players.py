"""Players told apart by the link to their page: histories, box scores and headshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.operators import matching as MT
from courtflow.operators.merge import first_per_key
from courtflow.plans import extract as E
from courtflow.plans import lookups as LK
from courtflow.plans import staging as S
from courtflow.plans import warehouse as W
from courtflow.session import checkpointed
from courtflow.sources import pages as P

VERSIONED = ("player", "number", "position", "height", "weight")


def player_history(raw: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated versions of every player on every team, and the roster rows without a link.

    A version is a run of consecutive seasons in which the columns VERSIONED stay
    the same, NULL being equal to NULL.
    """
    rows, _ = S.listed_rosters(raw, S.listed_teams(lines), links=True)
    rows = S.shape_roster(rows.filter(F.col("player").isNotNull()))
    typed = checkpointed(W.typed_rosters(rows, "player_url", "page_id", "row_idx"))
    unlinked = typed.filter(F.col("player_url").isNull()).select("page_id", "team", "season", "player", F.lit("no_player_link").alias("reason"))
    keys = ["player_url", "team", "season"]
    listed = first_per_key(typed.filter(F.col("player_url").isNotNull()).select(*keys, *VERSIONED, "row_idx"), keys, "row_idx")
    seasons = Window.partitionBy("player_url", "team").orderBy("season")
    state = F.struct((F.col("season") - F.row_number().over(seasons)).alias("run"), *VERSIONED)
    changed = listed.withColumn("state", state).withColumn("before", F.lag("state").over(seasons))
    changed = changed.withColumn("version", F.sum((~F.col("state").eqNullSafe(F.col("before"))).cast("int")).over(seasons))
    versions = changed.groupBy("player_url", "team", "version").agg(
        F.min("season").alias("valid_from"),
        F.max("season").alias("valid_to"),
        F.first(F.struct(*VERSIONED)).alias("v"),
    )
    return versions.select("player_url", "team", "valid_from", "valid_to", "v.*"), unlinked


def linked_rosters(raw: DataFrame) -> DataFrame:
    """(team, season, row_idx, candidate, player_url) of the newest roster of every team and season."""
    rows = S.roster_rows(S.season_pages(raw), S.TEAM_SEASON, links=True)
    return rows.filter(F.col("player").isNotNull()).select("team", "season", "row_idx", F.col("player").alias("candidate"), "player_url")


def landed_players(raw: DataFrame) -> DataFrame:
    """(page_id, url, page_ord) of the newest usable landing of every player page."""
    pages = P.usable_pages(raw, ["player"]).groupBy("url")
    return pages.agg(F.max_by("page_id", "src_ord").alias("page_id"), F.max("src_ord").alias("page_ord"))


def pages_of_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """(player_url, player_page_id): the newest page whose address ends with each link."""
    name = lambda url: F.regexp_extract(url, r"([^/]*)\z", 1)
    met = links.select("player_url", name("player_url").alias("file")).distinct().join(
        pages.select("page_id", "url", "page_ord", name("url").alias("file")), "file"
    )
    met = met.filter(F.col("url").endswith(F.col("player_url")))
    return met.groupBy("player_url").agg(F.max_by("page_id", "page_ord").alias("player_page_id"))


def box_score_players(raw: DataFrame, period: str = "GAME", stat_type: str = "BASIC") -> DataFrame:
    """Box scores with names spelled as on the team's roster, and each player's own page.

    A player is looked up on the roster of the row's own team and season, so
    namesakes elsewhere never change a row.
    """
    E.check_box_args(period, stat_type)
    rows = E.box_score_rows(P.usable_pages(raw, ["box_score"]), period, stat_type, P.BY_URL)
    rows = rows.withColumnRenamed("player", "player_raw")
    roster = checkpointed(linked_rosters(raw))
    named = MT.reconcile_names(rows, roster, ["team", "season"], "player_raw", "row_idx")
    first = roster.groupBy("team", "season", F.col("candidate").alias("player")).agg(F.min_by("player_url", "row_idx").alias("player_url"))
    known = first.join(pages_of_links(first.filter("player_url IS NOT NULL"), landed_players(raw)), "player_url", "left")
    found = named.join(known, ["team", "season", "player"], "left")
    keys = ["page_id", "game_date", "season", "team", "seq", "player_raw", "player", "player_url", "player_page_id"]
    return P.cells_long(found, keys, skip_first=1)


def player_headshots(
    requests: DataFrame, catalogue: DataFrame, aliases: DataFrame, raw: DataFrame, base: str = "/images/players/"
) -> DataFrame:
    """The address of each requested player's headshot, named like the player's page.

    A name that leads to pages in several leagues takes the first league's.
    """
    matched = MT.fuzzy_match_names(requests, catalogue)
    wanted = matched.filter(F.col("match_ord").isNotNull()).select(F.col("match_ord").alias("ord")).distinct()
    resolved = LK.resolve_catalogue_pages(raw, catalogue.join(wanted, "ord", "left_semi"), aliases)
    chosen = resolved.groupBy(F.col("ord").alias("match_ord")).agg(F.min(F.struct("league", "page_id"))["page_id"].alias("page_id"))
    pages = chosen.join(landed_players(raw).select("page_id", F.col("url").alias("page_url")), "page_id")
    file = F.regexp_replace(F.regexp_extract("page_url", r"([^/]*)\z", 1), r"html\z", "jpg")
    return matched.join(pages, "match_ord", "left").select(
        "request_id", "name", "match", "page_url", F.concat(F.lit(base), file).alias("headshot")
    )

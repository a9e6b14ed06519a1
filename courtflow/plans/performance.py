"""How well teams and players did, set against their opponents and the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions import columns as C
from courtflow.operators.linear import balance_links
from courtflow.operators.merge import first_per_key
from courtflow.plans import staging as S
from courtflow.session import checkpointed


def played_games(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Every staged game with a winner: its season, league, type, teams, date and points."""
    games = S.stage_schedule(feed, codes, numbered=False, scores=True).rows
    games = games.filter((F.col("home_team") != F.col("away_team")) & (F.col("home_points") != F.col("away_points")))
    return games.filter(F.col("date").isNotNull()).select(
        C.season_of_date("date").alias("season"), "league", "game_type", "home_team", "away_team", "date", "home_points", "away_points"
    )


def team_strength(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Every team's rating per season: its average margin, corrected for its opponents' ratings.

    ``mov`` is a team's mean margin, ``sos`` the mean rating of its opponents, taken
    once per game, and the rating ``srs`` is their sum.  As each rating depends on the
    others, all of a season are solved at once: a team's rating minus an
    opponent's, added up over its games, is its total margin.
    """
    games = played_games(feed, codes)
    margin = F.col("home_points") - F.col("away_points")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("other"), margin.alias("margin")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("other"), (-margin).alias("margin")),
    )
    pairs = games.select("season", F.explode(sides).alias("s")).groupBy("season", "s.team", "s.other").agg(
        F.count(F.lit(1)).alias("n"), F.sum("s.margin").alias("margin")
    )
    pairs = checkpointed(pairs)
    teams = pairs.groupBy("season", "team").agg(F.sum("n").alias("games"), F.sum("margin").alias("margin"))
    ratings = balance_links(
        pairs.select(F.col("season").alias("grp"), F.col("team").alias("node"), "other", "n"),
        teams.select(F.col("season").alias("grp"), F.col("team").alias("node"), F.col("margin").alias("load")),
    )
    rated = teams.join(ratings.select(F.col("grp").alias("season"), F.col("node").alias("team"), "value"), ["season", "team"])
    mov = F.col("margin") / F.col("games")
    return rated.select("season", "team", "games", mov.alias("mov"), (F.col("value") - mov).alias("sos"), F.col("value").alias("srs"))


def shots_with_score(games: DataFrame, raw: DataFrame) -> DataFrame:
    """Shots of all games with landed plays, each with the score before it.

    The score is that of the last play, in page order, of an earlier period or of
    the same period with more time left; 0-0 if there is none.  Plays and shots of a
    game are put in the order of the clock, so one pass over them carries the score
    along.  Shots with an unreadable clock have no score.
    """
    game = ["home_team", "away_team", "date"]
    clock = C.clock_tenths("time_remaining")
    shots = S.game_shots(games, raw)[0].filter(F.col("quarter").isNotNull())
    shots = shots.select(
        *game,
        F.col("quarter").alias("period"),
        clock.alias("clock"),
        F.lit(False).alias("is_play"),
        F.struct(F.col("team"), F.col("player"), C.make_miss_flag("make_miss").alias("made"), F.col("value")).alias("shot"),
        F.lit(None).cast("struct<row:int,home:int,away:int>").alias("score"),
    )
    score = F.struct(F.col("row_idx").alias("row"), F.col("home_score").alias("home"), F.col("away_score").alias("away"))
    plays = S.game_plays(games, raw).select(
        *game,
        "period",
        clock.alias("clock"),
        F.lit(True).alias("is_play"),
        F.lit(None).cast(shots.schema["shot"].dataType).alias("shot"),
        F.when(clock.isNotNull() & F.col("period").isNotNull(), score).alias("score"),
    )
    # At the same time, shots stand before plays: only plays with more time left count.
    so_far = Window.partitionBy(*game).orderBy("period", F.desc_nulls_last("clock"), "is_play")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = shots.unionByName(plays).select(
        "*", F.max("score").over(so_far).alias("before"), F.bool_or("is_play").over(Window.partitionBy(*game)).alias("has_plays")
    )
    readable = F.col("clock").isNotNull()
    return events.filter(~F.col("is_play") & F.col("has_plays")).select(
        *game,
        "period",
        "clock",
        "shot.*",
        F.when(readable, F.coalesce("before.home", F.lit(0))).alias("home_score"),
        F.when(readable, F.coalesce("before.away", F.lit(0))).alias("away_score"),
    )


def clutch_shooting(feed: DataFrame, codes: DataFrame, raw: DataFrame, minutes: int = 5, margin: int = 5) -> DataFrame:
    """Each player's shooting per season and team, in close final minutes and otherwise.

    A shot is clutch in the last ``minutes`` of the fourth quarter while the scores
    before it are at most ``margin`` points apart.
    """
    shots = shots_with_score(S.scheduled_games(feed, codes), raw)
    late = (F.col("period") == 4) & (F.col("clock") <= minutes * 600)
    clutch = F.coalesce(late & (F.abs(F.col("home_score") - F.col("away_score")) <= margin), F.lit(False))
    made = F.coalesce("made", F.lit(False))
    return shots.groupBy(C.season_of_date("date").alias("season"), "team", "player").agg(
        F.count_if(clutch).alias("clutch_attempts"),
        F.count_if(clutch & made).alias("clutch_makes"),
        F.coalesce(F.sum(F.when(clutch & made, F.col("value"))), F.lit(0)).cast("long").alias("clutch_points"),
        F.count_if(~clutch).alias("other_attempts"),
        F.count_if(~clutch & made).alias("other_makes"),
    )


def standings_by_date(feed: DataFrame, codes: DataFrame, lines: DataFrame, game_types: tuple[str, ...] = ("Regular Season",)) -> DataFrame:
    """Every team's standing on every game day of its league and season.

    A team has a row from the season's first game day on, even before its own first
    game.  ``gb`` is its distance in games to the best team of its conference on that
    day; teams without a known conference are compared with each other.
    """
    games = played_games(feed, codes).filter(F.col("game_type").isin(*game_types))

    def side(team, own, other):
        return F.struct(F.col(team).alias("team"), F.col(own).alias("own"), F.col(other).alias("other"))

    sides = F.array(side("home_team", "home_points", "away_points"), side("away_team", "away_points", "home_points"))
    season = ["league", "season"]
    played = games.select(*season, "date", F.explode(sides).alias("s")).groupBy(*season, "date", "s.team").agg(
        F.count_if(F.col("s.own") > F.col("s.other")).alias("w"),
        F.count_if(F.col("s.own") < F.col("s.other")).alias("l"),
        F.sum("s.own").alias("own"),
        F.sum("s.other").alias("other"),
    )
    played = checkpointed(played)
    # At most one date per day of the year, so the dates of a season fit in one row.
    days = played.groupBy(*season).agg(F.collect_set("date").alias("dates"))
    teams = played.select(*season, "team").distinct().alias("t")
    same = F.col("t.league").eqNullSafe(F.col("d.league")) & (F.col("t.season") == F.col("d.season"))
    idle = teams.join(days.alias("d"), same).select("t.league", "t.season", F.explode("d.dates").alias("date"), "t.team")
    idle = idle.select("*", *[F.lit(0).cast("long").alias(c) for c in ("w", "l", "own", "other")])
    key = [*season, "date", "team"]
    daily = played.unionByName(idle).groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("w", "l", "own", "other")])

    so_far = Window.partitionBy(*season, "team").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(*key, *[F.sum(c).over(so_far).alias(c) for c in ("w", "l", "own", "other")])
    known = first_per_key(S.stage_teams(lines).rows, ["column2"], "line_no")
    totals = totals.join(known.select(F.col("column2").alias("team"), F.col("column3").alias("conference")), "team", "left")
    lead = F.col("w") - F.col("l")
    best = F.max(lead).over(Window.partitionBy(*season, "date", "conference"))
    n = F.col("w") + F.col("l")
    return totals.select(
        *season,
        "date",
        "conference",
        "team",
        "w",
        "l",
        F.try_divide("w", n).alias("wl_pct"),
        ((best - lead) / 2).alias("gb"),
        F.try_divide("own", n).alias("ps_g"),
        F.try_divide("other", n).alias("pa_g"),
    )


def nearby_rates(spots: DataFrame, group: list[str], reach: int) -> DataFrame:
    """The share made of all shots whose x and y are each at most ``reach`` away, for every spot with shots.

    ``spots`` holds (``group``, x, y, n, made), any number of rows per spot.  Shots are
    first added up by spot, so the work depends on how many spots the court has, not on the
    number of shots.  Each column of spots then takes in the columns beside it, and a
    sliding range along y adds up the rest, so spots are never paired with each other.
    """
    at = spots.groupBy(*group, "x", "y").agg(F.sum("n").alias("n"), F.sum("made").alias("made"))
    strip = F.floor(F.col("x") / (reach + 1))
    lanes = at.select(*group, "x").distinct()
    around = lanes.select(*group, F.col("x").alias("near"), F.explode(F.sequence(strip - 1, strip + 1)).alias("strip"))
    lanes = lanes.select(*group, "x", strip.alias("strip")).join(around, [*group, "strip"])
    lanes = lanes.filter(F.abs(F.col("x") - F.col("near")) <= reach).drop("strip")
    wide = at.withColumnRenamed("x", "near").join(lanes, [*group, "near"]).groupBy(*group, "x", "y").agg(
        F.sum("n").alias("n"), F.sum("made").alias("made"), F.bool_or(F.col("x") == F.col("near")).alias("is_spot")
    )
    along = Window.partitionBy(*group, "x").orderBy("y").rangeBetween(-reach, reach)
    rate = F.sum("made").over(along) / F.sum("n").over(along)
    return wide.select(*group, "x", "y", "is_spot", rate.alias("rate")).filter("is_spot").drop("is_spot")


def shot_making(feed: DataFrame, codes: DataFrame, raw: DataFrame, reach: float = 2.0) -> DataFrame:
    """Each player's points per season and team against what all players score from the same spots.

    A shot is expected to go in as often as all shots of its season and value taken at
    most ``reach`` feet away along each side of the court, itself included.
    """
    shots = S.game_shots(S.scheduled_games(feed, codes), raw)[0].filter(F.col("quarter").isNotNull())
    shots = shots.select(
        C.season_of_date("date").alias("season"),
        "team",
        "player",
        "value",
        *[F.round(C.clean_number(c) * 100).cast("long").alias(c) for c in ("x", "y")],
        C.make_miss_flag("make_miss").alias("hit"),
    ).dropna(subset=["x", "y", "value", "hit"])
    spots = shots.groupBy("season", "team", "player", "value", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("made")
    )
    spots = checkpointed(spots)
    rated = spots.join(nearby_rates(spots, ["season", "value"], round(reach * 100)), ["season", "value", "x", "y"])
    return rated.groupBy("season", "team", "player").agg(
        F.sum("n").alias("attempts"),
        F.sum(F.col("value") * F.col("made")).alias("points"),
        F.sum(F.col("value") * F.col("n") * F.col("rate")).alias("expected_points"),
    ).withColumn("points_ratio", F.try_divide("points", "expected_points"))

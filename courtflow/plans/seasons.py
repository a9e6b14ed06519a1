"""The shot warehouse loaded one season at a time, its facts kept apart by season.

Dimensions are shared and only grow.  Each season's facts are a table of their
own under ``fcshoot_by_season/season=YYYY``, so a reload reads and writes no
other season's facts, and readers that filter on ``season`` open only its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.operators.merge import repeated_keys
from courtflow.plans import staging as S
from courtflow.plans import warehouse as W

FACTS = "fcshoot_by_season"
SEASON_STARTS = 9  # month; a season is named for the year in which it ends
ID_BITS = 40  # fact ids hold the season above this bit
GAME_KEY = ["hometeam", "awayteam", "gamedate"]


def season_of(date: str) -> Column:
    """The season that a date belongs to."""
    return F.year(date) + F.when(F.month(date) >= SEASON_STARTS, 1).otherwise(0)


class SeasonWarehouse(W.Warehouse):
    """Warehouse tables whose facts are loaded and replaced by season.

    The staging and clean tables hold the season loaded last.
    """

    def load(self, inputs: W.Inputs, seasons: list[int] | None = None) -> None:
        """Loads the given seasons in turn, by default all with a scheduled game.

        A season that holds a game twice is refused: its facts stay as they
        were, and the repeated keys are stored in ``refused_games/season=YYYY``.
        """
        schedule = S.stage_schedule(inputs.feed, inputs.codes).rows.withColumn("_season", season_of("date"))
        if seasons is None:
            found = schedule.filter("_season IS NOT NULL").select("_season").distinct()
            seasons = sorted(r[0] for r in found.collect())
        # The team file belongs to every season, so it is loaded once.
        self.store.write("stgteam", S.stage_teams(inputs.lines).rows)
        self.store.write("transformteam", W.clean_teams(self.store.read("stgteam")))
        self.load_reference_dimensions(W.RunLog())
        for season in seasons:
            games = schedule.filter(F.col("_season") == season).drop("_season")
            self._stage_season(inputs, games, season)
            self.load_clean()
            refused = repeated_keys(self.store.read("transformschedule"), GAME_KEY)
            reported = f"refused_games/season={season}"
            if refused.isEmpty():
                self.load_game_dimensions(W.RunLog())
                self._load_facts(season)
                if self.store.exists(reported):  # an earlier load was refused
                    self.store.write(reported, refused)
            else:
                self.store.write(reported, refused)

    def _stage_season(self, inputs: W.Inputs, games: DataFrame, season: int) -> None:
        st = self.store
        st.write("stgschedule", games)
        coded = st.read("stgschedule").filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        st.write("stgroster", S.stage_rosters(inputs.raw, inputs.lines, season).rows)
        first, end = (f"{year}-{SEASON_STARTS:02d}-01" for year in (season - 1, season))
        charts = inputs.raw.filter(F.col("game_date").between(F.lit(first).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
        st.write("stgshotchart", S.stage_shots(inputs.feed, inputs.codes, charts, games=coded).rows)

    def _load_facts(self, season: int) -> None:
        """Replaces the season's facts by those of its clean shots, matched with its own games and players only."""
        st = self.store
        resolved = W.resolve_shots(
            st.read("transformshotchart"),
            self.table("dimmatch").join(st.read("transformschedule").select(*GAME_KEY), GAME_KEY, "left_semi"),
            self.table("dimplayer").join(st.read("transformroster").select("player"), "player", "left_semi"),
            self.table("dimteam").join(st.read("transformteam").select("teamabv"), "teamabv", "left_semi"),
            self.table("dimtime"),
            self.table("dimshotzone"),
        )
        none = self.spark.createDataFrame([], W.STAR_SCHEMAS["fcshoot"])
        result = W.fact_shots(none, resolved, stored_input=True, target_empty=True)
        facts = result.inserted.withColumn("shootid", F.col("shootid") + F.lit(season << ID_BITS))
        st.write(f"{FACTS}/season={season}", facts)
        st.write(f"fcshoot_rejects/season={season}", result.refused)

    def fact_table(self) -> DataFrame:
        """The facts of every loaded season, with ``season`` as a partition column."""
        names = [f"{FACTS}/{n}" for n in self.store.names(FACTS)]
        paths = [self.store.path(n, v) for n in names if (v := self.store.version(n)) is not None]
        if not paths:
            none = self.spark.createDataFrame([], W.STAR_SCHEMAS["fcshoot"])
            return none.withColumn("season", F.lit(None).cast("int"))
        return self.spark.read.option("basePath", f"{self.store.root}/{FACTS}").parquet(*paths)

    def facts(self) -> DataFrame:
        """Every fact with its season and its natural keys."""
        tables = {n: self.table(n) for n in W.STAR_TABLES if n != "fcshoot"}
        return W.fact_rows(tables | {"fcshoot": self.fact_table()}, ["season", *W.RESULT_COLUMNS])

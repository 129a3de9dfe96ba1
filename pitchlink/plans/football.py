"""One run of the football job: load, prepare, link, summarise, report.

:class:`FootballRun` builds each stage on first use and stores it in its :class:`TableStore`, so
later stages and reports read short, stored inputs and the raw event log is scanned once.

    run = FootballRun(spark, "/data/football")
    run.summary.show()
    run.run_all()  # every stage and report, in order
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.plans import linkage, prepare, reports, summary
from pitchlink.sources.readers import read_source
from pitchlink.sources.store import TableStore


class FootballRun:
    """The football tables under ``source_dir`` and every table derived from them.

    ``source_dir`` holds ``roster``, ``match_events`` and ``games`` (and, for some jobs,
    ``link_labels`` and ``event_codes``) as ``{name}.{fmt}``. Derived tables go to ``store``,
    by default a new folder under the session's shared checkpoint folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store: TableStore | None = None,
        fmt: str = "parquet",
        resume: bool = False,
        arrived_before: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.store = store or TableStore.for_run(spark)
        self.resume = resume
        self.arrived_before = arrived_before

    # Inputs, as delivered.
    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.fmt)

    @cached_property
    def raw_roster(self) -> DataFrame:
        return self.read("roster")

    @cached_property
    def raw_events(self) -> DataFrame:
        """The event log; with ``arrived_before``, as it was at that time."""
        events = self.read("match_events")
        if self.arrived_before is None:
            return events
        return events.where(F.col("ingested_at") < F.lit(self.arrived_before).cast("timestamp"))

    @cached_property
    def raw_games(self) -> DataFrame:
        return self.read("games")

    def _stage(self, name: str, build) -> DataFrame:
        if self.resume and self.store.exists(name):
            return self.store.load(name)
        return self.store.save(build(), name)

    # Prepared inputs.
    @cached_property
    def roster(self) -> DataFrame:
        """Prepared roster. Cheap to derive from the source, so it is not stored here."""
        return prepare.prepare_roster(self.raw_roster)

    @cached_property
    def prepared_events(self) -> DataFrame:
        """Prepared events (not stored; the narrow grain below is what later stages read)."""
        return prepare.prepare_events(self.raw_events)

    @cached_property
    def games(self) -> DataFrame:
        """One row per game key."""
        return prepare.unique_games(self.raw_games)

    @cached_property
    def grain(self) -> DataFrame:
        """Events reduced to ``(player, event_team, id_odsp)`` with goal and row counts, stored."""
        return self._stage("event_grain", lambda: summary.event_grain(self.prepared_events))

    @cached_property
    def event_keys(self) -> DataFrame:
        """Distinct ``(player, event_team)`` with match keys, derived from the grain and stored:
        every round and the linkage audits read this narrow table instead of regrouping the grain."""
        return self._stage("event_keys", lambda: linkage.event_match_keys(self.grain))

    @cached_property
    def roster_keys(self) -> DataFrame:
        """``id, name, last_name, club`` of the prepared roster, stored so the rounds read four
        columns instead of normalising the roster again."""
        return self._stage("roster_keys", lambda: linkage.roster_match_keys(self.roster))

    # Linkage.
    @cached_property
    def cascade(self) -> linkage.Cascade:
        return linkage.Cascade(self.event_keys, self.roster_keys, self.store, resume=self.resume)

    @property
    def links(self) -> DataFrame:
        """Every link: ``player, id, club, round, scoped``."""
        return self.cascade.links

    # Totals and summary.
    @cached_property
    def counted(self) -> DataFrame:
        """Grain rows whose game is in the game list, with date and season."""
        return summary.counted_grain(self.grain, self.games)

    @cached_property
    def career(self) -> DataFrame:
        """Totals over all teams for links valid for every team."""
        return summary.career_totals(self.counted, self.cascade.unscoped())

    @cached_property
    def club(self) -> DataFrame:
        """Totals over the linked club only, for club-bound links."""
        return summary.club_totals(self.counted, self.cascade.scoped())

    @cached_property
    def summary(self) -> DataFrame:
        """The player summary, stored: 46 columns, one row per linked ``(player, id)``."""
        return self._stage(
            "player_summary", lambda: summary.player_summary(self.career, self.club, self.roster)
        )

    @cached_property
    def unmatched(self) -> DataFrame:
        """Counted event players missing from the summary, unordered."""
        return summary.unmatched_players(self.counted, self.summary)

    def run_all(self) -> dict[str, DataFrame]:
        """Load, link and summarise, then build every report from the stored summary, in that order.

        Each result is stored under its name, replacing an earlier one, or kept if the run resumes.
        """
        links = lambda frame: frame.select("player", "id")
        steps = {
            "prepare_roster": lambda: self.roster,
            "prepare_events": lambda: self.prepared_events,
            "load_games": lambda: self.games,
            "match_exact": lambda: self.cascade.round(1),
            "match_initial_club": lambda: self.cascade.round(2),
            "links_first_two_rounds": lambda: links(self.cascade.through(2)),
            "match_initial": lambda: self.cascade.round(3),
            "links_first_three_rounds": lambda: links(self.cascade.through(3)),
            "match_surname": lambda: self.cascade.round(4),
            "links_final": lambda: links(self.cascade.unscoped()),
            "player_summary": lambda: self.summary,
            "median_goals_by_height": lambda: reports.median_goals_by_height(self.summary),
            "goals_at_height": lambda: reports.goals_at_height(self.summary),
            "top_positions": lambda: reports.top_positions(self.summary),
            "goals_per_game": lambda: reports.goals_per_game(self.summary),
            "club_goals_per_game": lambda: reports.club_goals_per_game(self.summary),
            "duplicate_ids": lambda: reports.duplicate_ids(self.summary),
            "duplicate_players": lambda: reports.duplicate_players(self.summary),
            "player_lookup": lambda: reports.player_lookup(self.summary),
            "unmatched_players": lambda: reports.order_unmatched_players(self.unmatched),
            "summary_row_count": lambda: reports.summary_row_count(self.summary),
            "unmatched_scorer_count": lambda: reports.unmatched_scorer_count(self.unmatched),
            "unmatched_roster_count": lambda: reports.unmatched_roster_count(self.roster, self.summary),
            "unmatched_roster": lambda: reports.unmatched_roster(self.roster, self.summary),
        }
        stored_by_itself = {"player_summary", *(r.table for r in linkage.ROUNDS)}
        return {name: build() if name in stored_by_itself else self._stage(name, build) for name, build in steps.items()}

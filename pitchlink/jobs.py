"""Job entry points: each takes ``(spark, source_dir)`` and returns the job's result.

``source_dir`` holds the input tables as ``{name}.parquet``. By default each call is a fresh run: it
reads the inputs, stores the tables it builds in a new folder under the session's shared checkpoint
folder, and returns a DataFrame over the stored tables.

Every job also takes ``store``, a :class:`TableStore` to keep its tables in. A later call with the same
store replaces them, merges into its keyed tables and continues its streams. With ``resume=True`` it
reads the tables that are there and builds only the missing ones, so reports share one summary and a
stopped linkage goes on after its last stored round.
"""

from __future__ import annotations

from typing import TypedDict, Unpack
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.operators.changes import table_changes
from pitchlink.operators.dedupe import distinct_rows
from pitchlink.operators.merge import KeyedTable
from pitchlink.operators.sketches import approx_distinct_by, approx_median_by, top_by_sum
from pitchlink.plans import (
    analytics,
    appearances,
    audits,
    build_ups,
    chances,
    forecast,
    league_tables as tables,
    linkage,
    near_names,
    prepare,
    profiles,
    quality,
    reports,
    scoring,
    seasons,
    shared_names as names,
    streaks,
    strengths,
    transfers,
)
from pitchlink.plans import summary as summary_plan
from pitchlink.plans.football import FootballRun
from pitchlink.plans.summary import SUMMARY_COLUMNS
from pitchlink.sources.readers import register
from pitchlink.sources.store import TableStore, save_as_table
from pitchlink.streaming import jobs as stream_jobs
from pitchlink.streaming.feeds import source_feed
from pitchlink.streaming.final_scores import FinalScores


class Kept(TypedDict, total=False):
    """Where a job keeps its tables, and whether it reuses those that are there."""

    store: TableStore
    resume: bool


# Preparation.


def prepare_roster(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Prepared roster: every roster column, keys normalised, plus ``last_name``; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.roster, "prepared_roster")


def squeezed_name_keys(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Roster name keys without doubled, leading or trailing spaces, by a user-written vectorised step."""

    @F.pandas_udf("string")
    def squeeze(names: pd.Series) -> pd.Series:
        return names.str.split().str.join(" ")

    return prepare.custom_name_keys(FootballRun(spark, source_dir, **kept).raw_roster, squeeze)


def prepare_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Prepared events: every event row and column plus ``name`` and ``last_name``; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.prepared_events, "prepared_events")


def load_games(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The game list with one row per ``id_odsp``; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.games, "games")


# Linkage rounds.


def match_exact(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Round 1: ``(player, id)`` where the player string is the prepared name of exactly one id."""
    return FootballRun(spark, source_dir, **kept).cascade.round(1).select("player", "id")


def match_initial_club(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Round 2: initial key and team, blocks with exactly one free player."""
    return FootballRun(spark, source_dir, **kept).cascade.round(2)


def match_initial(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Round 3: initial key, blocks with one free player and one free id."""
    return FootballRun(spark, source_dir, **kept).cascade.round(3)


def match_surname(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Round 4: surname key, blocks with one free player and one free id."""
    return FootballRun(spark, source_dir, **kept).cascade.round(4)


def links_first_two_rounds(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Links of rounds 1 and 2, the exclusions of round 3; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.cascade.through(2).select("player", "id"), "links_first_two_rounds")


def links_first_three_rounds(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Links of rounds 1 to 3, the exclusions of round 4; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.cascade.through(3).select("player", "id"), "links_first_three_rounds")


def links_final(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Links that hold for every team: rounds 1, 3 and 4."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.cascade.unscoped().select("player", "id"), "links_final")


def link_cascade(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Every link with its round: ``player, id, club, round, scoped``.

    Each round's table and the links after rounds 1 to 3 are stored.
    """
    return FootballRun(spark, source_dir, **kept).cascade.run(store_unions=True)


def near_name_links(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Round 5: players and ids of one team, still free, whose surnames are at most two edits apart; stored."""
    run = FootballRun(spark, source_dir, **kept)
    players = near_names.own_teams(run.prepared_events)
    return run.store.save(near_names.near_name_links(players, run.roster_keys, run.links), "match_near_name")


# Totals and summary.


def summary_career(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals, games and last date over all teams, for links of rounds 1, 3 and 4; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.career, "summary_career")


def summary_club(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals, games and last date over the linked club only, for round-2 links; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(run.club, "summary_club")


def player_summary(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The main job: raw inputs to one stored summary row per linked player and roster id."""
    return FootballRun(spark, source_dir, **kept).summary


def season_summary(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals and games per roster id and season, beside the club, money and ratings of that season; stored."""
    run = FootballRun(spark, source_dir, **kept)
    totals = seasons.season_totals(run.prepared_events, run.games)
    return run.store.save(seasons.season_summary(totals, run.read("roster_snapshots")), "season_summary")


def summary_changes(
    spark: SparkSession, source_dir: str, since: str = "2016-08-01 00:00:00", **kept: Unpack[Kept]
) -> DataFrame:
    """Summary rows that the events delivered from ``since`` on add, remove or change.

    The summary before is built from the earlier events alone, linkage included, as a new namesake can
    undo a link. Its tables are kept in a store of their own, named for that time.
    """
    after = FootballRun(spark, source_dir, **kept)
    earlier = TableStore(spark, after.store.path(f"before_{crc32(since.encode()):08x}"))
    before = FootballRun(spark, source_dir, store=earlier, resume=after.resume, arrived_before=since)
    found = table_changes(before.summary, after.summary, ["player", "id"], ["sum_goals", "num_of_games", "max_date"])
    return found.select(
        "player",
        "id",
        "change",
        F.col("before.sum_goals").alias("goals_before"),
        F.col("before.num_of_games").alias("games_before"),
        F.col("after.sum_goals").alias("goals_after"),
        F.col("after.num_of_games").alias("games_after"),
    )


def summary_from_csv(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The player summary from delimited inputs: ``roster.csv``, ``games.csv`` and
    ``match_events.csv`` under ``source_dir`` (single files or folders of parts), each with a
    header row and the declared columns in order."""
    return FootballRun(spark, source_dir, fmt="csv", **kept).summary


# Duplicate roster ids in the summary, written as SQL over the registered views.
DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS c
FROM summary
GROUP BY id
HAVING count(*) > 1
ORDER BY c DESC
"""


def summary_sql(
    spark: SparkSession, source_dir: str, statement: str = DUPLICATE_IDS_SQL, **kept: Unpack[Kept]
) -> DataFrame:
    """Answer a SQL ``statement`` over one run's tables, registered as session views ``summary``
    (the player summary), ``roster`` (prepared roster), ``links`` (every link) and ``games``.

    The default statement lists roster ids on more than one summary row.
    """
    run = FootballRun(spark, source_dir, **kept)
    register(run.summary, "summary")
    register(run.roster, "roster")
    register(run.links, "links")
    register(run.games, "games")
    return spark.sql(statement)


def _summary_table_name(source_dir: str) -> str:
    return f"player_summary_{crc32(source_dir.encode()):08x}"


def create_summary_table(spark: SparkSession, source_dir: str, table: str | None = None, **kept: Unpack[Kept]) -> DataFrame:
    """Store the player summary as a catalog table, unless the catalog has the table already.

    The table's name is made from ``source_dir`` unless one is given.
    """
    table = table or _summary_table_name(source_dir)
    if not spark.catalog.tableExists(table):
        return replace_summary_table(spark, source_dir, table, **kept)
    return spark.table(table)


def replace_summary_table(spark: SparkSession, source_dir: str, table: str | None = None, **kept: Unpack[Kept]) -> DataFrame:
    """Store the player summary as a catalog table, in place of any earlier one of that name."""
    run = FootballRun(spark, source_dir, **kept)
    table = table or _summary_table_name(source_dir)
    return save_as_table(run.summary, table, path=run.store.path(f"tables/{table}"))


def scan_summary_table(spark: SparkSession, source_dir: str, table: str | None = None, **kept: Unpack[Kept]) -> DataFrame:
    """Read the summary's catalog table by name, after building it if this catalog has none yet."""
    table = table or _summary_table_name(source_dir)
    create_summary_table(spark, source_dir, table, **kept)
    return spark.sql(f"SELECT * FROM {table}")


def full_run(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Run everything from the raw inputs to the last report and list what was stored: ``step``,
    ``result`` (the name of its table in the store) and ``n_rows``."""
    results = FootballRun(spark, source_dir, **kept).run_all()
    rows = [(step, name, found.count()) for step, (name, found) in enumerate(results.items(), 1)]
    return spark.createDataFrame(rows, "step int, result string, n_rows long")


# Reports over the summary.


def median_goals_by_height(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.median_goals_by_height(FootballRun(spark, source_dir, **kept).summary)


def goals_at_height(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.goals_at_height(FootballRun(spark, source_dir, **kept).summary)


def goals_histogram(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.goals_histogram(FootballRun(spark, source_dir, **kept).summary)


def top_positions(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.top_positions(FootballRun(spark, source_dir, **kept).summary)


def goals_per_game(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.goals_per_game(FootballRun(spark, source_dir, **kept).summary)


def club_goals_per_game(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.club_goals_per_game(FootballRun(spark, source_dir, **kept).summary)


def duplicate_ids(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.duplicate_ids(FootballRun(spark, source_dir, **kept).summary)


def duplicate_players(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.duplicate_players(FootballRun(spark, source_dir, **kept).summary)


def player_lookup(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Full summary rows of the players that repeat in the summary."""
    return reports.player_lookup(FootballRun(spark, source_dir, **kept).summary)


def wingers(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals and games of the linked players on either wing."""
    return reports.players_at(FootballRun(spark, source_dir, **kept).summary, ["LW", "RW"])


def unmatched_players(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.order_unmatched_players(FootballRun(spark, source_dir, **kept).unmatched)


def summary_row_count(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.summary_row_count(FootballRun(spark, source_dir, **kept).summary)


def unmatched_scorer_count(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return reports.unmatched_scorer_count(FootballRun(spark, source_dir, **kept).unmatched)


def unmatched_roster_count(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return reports.unmatched_roster_count(run.roster, run.summary)


def unmatched_roster(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return reports.unmatched_roster(run.roster, run.summary)


# Event-log and game analytics.


def _counted_with_league(run: FootballRun) -> DataFrame:
    return run.grain.join(run.games.select("id_odsp", "date", "season", "league"), "id_odsp")


def game_score_reconciliation(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Games with detailed events whose latest goal events disagree with the recorded score."""
    run = FootballRun(spark, source_dir, **kept)
    return analytics.game_score_reconciliation(run.raw_events, run.games)


def top_scorers_by_league_season(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The ten leading event scorers of each league and season, ties at the cut included."""
    return analytics.top_scorers_by_league_season(_counted_with_league(FootballRun(spark, source_dir, **kept)))


def assist_pairs(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return analytics.assist_pairs(FootballRun(spark, source_dir, **kept).raw_events)


def playmaker_ranks(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Players ranked by whom they set up: an assist counts for more if its scorer is important as well."""
    run = FootballRun(spark, source_dir, **kept)
    return analytics.playmaker_ranks(analytics.assist_pairs(run.raw_events), run.store)


def shot_conversion_by_player(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return analytics.shot_conversion_by_player(FootballRun(spark, source_dir, **kept).raw_events)


def goal_minute_distribution(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return analytics.goal_minute_distribution(FootballRun(spark, source_dir, **kept).raw_events)


def home_away_goals_by_league(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return analytics.home_away_goals_by_league(FootballRun(spark, source_dir, **kept).games)


def event_mix_by_league(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return analytics.event_mix_by_league(run.raw_events, run.games, run.read("event_codes"))


def club_season_goals(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals and games per prepared team and season, goals per game over team totals."""
    return analytics.club_season_goals(FootballRun(spark, source_dir, **kept).counted)


def orphan_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return analytics.orphan_events(run.raw_events, run.games)


def late_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Event rows that arrived two or more days after their game day."""
    run = FootballRun(spark, source_dir, **kept)
    return analytics.late_events(run.raw_events, run.games, days=2)


def league_tables(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The table of every league and season after each of its match days."""
    return tables.league_tables(FootballRun(spark, source_dir, **kept).games)


def player_appearances(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Minutes on the pitch and goals per player and game; also stores goals per 90 minutes per player."""
    run = FootballRun(spark, source_dir, **kept)
    found = run.store.save(appearances.player_appearances(run.raw_events), "player_appearances")
    run.store.save(appearances.scoring_per_90(found), "scoring_per_90")
    return found


def goal_build_ups(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Event sequences that come before goals more often than before missed shots."""
    run = FootballRun(spark, source_dir, **kept)
    return build_ups.goal_patterns(run.store.save(build_ups.shot_build_ups(run.raw_events), "shot_build_ups"))


def team_strengths(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Attack and defence of every team and the home advantage of its league, from recorded scores."""
    return strengths.team_strengths(FootballRun(spark, source_dir, **kept).games)


# Questions answered from the summary.


def roster_money_by_club(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Per roster club: players, value and wage in euros, linked players, their goals and value per goal."""
    run = FootballRun(spark, source_dir, **kept)
    return profiles.roster_money_by_club(run.roster, run.summary)


def rating_goal_correlation(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return profiles.rating_goal_correlation(FootballRun(spark, source_dir, **kept).summary)


def goals_by_rating_band(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return profiles.goals_by_rating_band(FootballRun(spark, source_dir, **kept).summary, "finishing")


def goals_by_age(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return profiles.goals_by_age(run.summary, run.raw_roster)


def scoring_rate_by_position(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return profiles.scoring_rate_by_position(FootballRun(spark, source_dir, **kept).summary)


def player_season_goals(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Goals and games per linked player, roster id and season."""
    run = FootballRun(spark, source_dir, **kept)
    return summary_plan.player_season_totals(run.counted, run.cascade.unscoped(), run.cascade.scoped())


def scoring_streaks(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Each linked player's longest series of consecutive games with a goal."""
    run = FootballRun(spark, source_dir, **kept)
    games = summary_plan.linked_games(run.counted, run.cascade.unscoped(), run.cascade.scoped())
    return streaks.scoring_streaks(games)


def goals_by_bodypart_and_foot(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return profiles.goals_by_bodypart_and_foot(
        run.raw_events, run.cascade.unscoped(), run.raw_roster, run.read("event_codes")
    )


def club_mismatch_links(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Links valid for every team whose player's events name another team than the roster club."""
    run = FootballRun(spark, source_dir, **kept)
    return profiles.club_mismatch_links(run.grain, run.cascade.unscoped())


def transfer_candidates(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Linked players who play for another team after a roster snapshot named their club, per team."""
    run = FootballRun(spark, source_dir, **kept)
    return transfers.transfer_candidates(run.raw_events, run.games, run.read("roster_snapshots"), run.links)


# Linkage audits.


def candidate_pairs(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return audits.candidate_pairs(run.event_keys, run.roster_keys)


def key_block_sizes(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return audits.key_block_sizes(run.event_keys, run.roster_keys)


def link_round_counts(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return audits.link_round_counts(spark, FootballRun(spark, source_dir, **kept).links)


def link_quality_by_round(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Precision and recall of each linkage round against the reviewed pairs."""
    run = FootballRun(spark, source_dir, **kept)
    return audits.link_quality_by_round(spark, run.links, scoring.latest_labels(run.read("link_labels")))


def shared_names(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Event names that were with several teams on one day, and so stand for several people."""
    run = FootballRun(spark, source_dir, **kept)
    spells = run.store.save(names.team_spells(run.prepared_events, run.games), "team_spells")
    return names.shared_names(spells, run.links)


def link_conflicts(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    return audits.link_conflicts(FootballRun(spark, source_dir, **kept).links)


def unmatched_reason_breakdown(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    candidates = audits.players_with_candidates(run.event_keys, run.roster_keys)
    return audits.unmatched_reason_breakdown(run.unmatched, run.links, candidates)


def goals_conservation(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return audits.goals_conservation(run.counted, run.summary, run.unmatched)


def link_coverage_by_league(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Per league: named event players and goals, and the share of each the summary covers."""
    run = FootballRun(spark, source_dir, **kept)
    return audits.link_coverage(run.grain, run.games, run.summary, ["league"])


def link_coverage_by_season(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Per league and season: named event players and goals, and the share of each the summary covers."""
    run = FootballRun(spark, source_dir, **kept)
    return audits.link_coverage(run.grain, run.games, run.summary, ["league", "season"])


def sampled_link_review(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """About one link in a hundred, drawn reproducibly, for manual review."""
    return audits.sampled_links(FootballRun(spark, source_dir, **kept).links, fraction=0.01, seed=42)


# Input checks, deduplication and merges.


def _checked(run: FootballRun, name: str, clean: DataFrame, bad: DataFrame) -> DataFrame:
    run.store.save(clean, f"clean_{name}")
    return run.store.save(bad, f"quarantine_{name}")


def validate_roster(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    clean, bad = quality.validate_roster(run.raw_roster)
    return _checked(run, "roster", clean, bad).select("id", "name", "club", "reason")


def validate_games(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    clean, bad = quality.validate_games(run.raw_games)
    return _checked(run, "games", clean, bad).select("id_odsp", "date", "reason")


def validate_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    clean, bad = quality.validate_events(run.raw_events, run.read("event_codes"))
    return _checked(run, "events", clean, bad).select("id_event", "id_odsp", "event_type", "is_goal", "reason")


def dedupe_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """One copy of each distinct event row; stored."""
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(distinct_rows(run.raw_events), "deduplicated_events")


def upsert_events(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Merge the delivered events into a stored table keyed by ``id_event``, latest arrival winning."""
    run = FootballRun(spark, source_dir, **kept)
    table = KeyedTable(run.store, "events", ["id_event"], bucket_on="id_odsp")
    table.merge_latest(run.raw_events, "ingested_at")
    return table.read().select(*run.raw_events.columns)


# Streaming jobs over the event feed of ``source_dir``.


def stream_event_ingest(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    table = stream_jobs.ingest_distinct(source_feed(spark, source_dir), run.store)
    return table.read().select(*run.raw_events.columns)


def stream_event_upsert(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    table = stream_jobs.upsert_latest(source_feed(spark, source_dir), run.store)
    return table.read().select(*run.raw_events.columns)


def stream_player_goal_totals(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.player_goal_totals(source_feed(spark, source_dir), run.store).read()


def stream_live_game_scores(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.live_game_scores(source_feed(spark, source_dir), run.store).read()


def stream_team_goals_by_game_date(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.team_goals_by_game_date(source_feed(spark, source_dir), run.games, run.store).read()


def stream_goals_by_arrival_hour(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.goals_by_arrival_hour(source_feed(spark, source_dir), run.store).read()


def stream_incremental_summary(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The player summary kept current from the event stream, with links fixed beforehand."""
    run = FootballRun(spark, source_dir, **kept)
    links = run.links
    # Every batch reads these two, so they are prepared once.
    games, roster = run.store.save(run.games, "stream_games"), run.store.save(run.roster, "stream_roster")
    table = stream_jobs.incremental_summary(source_feed(spark, source_dir), games, roster, links, run.store)
    return table.read().select(*SUMMARY_COLUMNS)


def stream_unmatched_players(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.unmatched_players(source_feed(spark, source_dir), run.links, run.store).read()


def stream_late_arrivals(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    run = FootballRun(spark, source_dir, **kept)
    return stream_jobs.late_arrivals(source_feed(spark, source_dir), run.games, run.store, days=2)


def stream_final_scores(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The final score of each game that has gone quiet; later rows of these games are kept apart."""
    run = FootballRun(spark, source_dir, **kept)
    return FinalScores(run.store).run(source_feed(spark, source_dir))


# Iterated matching, ambiguity clusters, approximate aggregates and models.


def match_until_stable(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Repeat the initial and surname rounds until a pass adds no link."""
    return linkage.match_until_stable(FootballRun(spark, source_dir, **kept).cascade)


def ambiguity_components(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Connected clusters of players and ids that share match keys, with their sizes."""
    run = FootballRun(spark, source_dir, **kept)
    return audits.ambiguity_components(run.event_keys, run.roster_keys, run.store)


def approx_median_goals_by_height(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    summary = FootballRun(spark, source_dir, **kept).summary.where(F.col("sum_goals") > 10)
    return approx_median_by(summary, "height", "sum_goals", alias="median_goals").orderBy(F.asc_nulls_first("height"))


def approx_distinct_players_by_team(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    events = FootballRun(spark, source_dir, **kept).prepared_events.where(F.col("event_team").isNotNull())
    return approx_distinct_by(events, "event_team", "player", rsd=0.01, alias="n_players")


def approx_top_scorers(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    events = FootballRun(spark, source_dir, **kept).raw_events.where(F.col("player").isNotNull())
    return top_by_sum(events, "player", "is_goal", 100, alias="goals")


def learned_link_scores(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Match probability of every candidate or reviewed pair, from a model trained on the reviews."""
    run = FootballRun(spark, source_dir, **kept)
    candidates = audits.candidate_pairs(run.event_keys, run.roster_keys)
    scores = scoring.learned_link_scores(run.read("link_labels"), candidates, run.event_keys, run.roster_keys)
    return run.store.save(scores, "learned_link_scores")


def learned_links(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """The event player that each roster id most likely is, by a model trained on the reviews; stored.

    Pairs that share a name key are considered, and those of one team with nearly equal names.
    """
    run = FootballRun(spark, source_dir, **kept)
    return run.store.save(learned_links_from(run, run.read("link_labels")), "learned_links")


def learned_links_from(run: FootballRun, labels: DataFrame) -> DataFrame:
    """The learned links of a run, from the given reviews."""
    near = near_names.near_name_pairs(near_names.own_teams(run.prepared_events), run.roster_keys)
    candidates = audits.candidate_pairs(run.event_keys, run.roster_keys).select("player", "id")
    candidates = candidates.unionByName(near.select("player", "id"))
    return scoring.learned_links(labels, candidates, run.event_keys, run.roster_keys, run.store)


def expected_goals(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """How likely each shot was to be a goal; also stores goals and expected goals per player."""
    run = FootballRun(spark, source_dir, **kept)
    shots = run.store.save(chances.shots(run.raw_events), "shots")
    scored = run.store.save(chances.expected_goals(shots, shots), "expected_goals")
    run.store.save(chances.goals_against_chances(scored), "expected_goals_by_player")
    return scored


def goal_forecast(spark: SparkSession, source_dir: str, season: int = 2017, **kept: Unpack[Kept]) -> DataFrame:
    """The goals each player listed in ``season`` may score then, from what was known before it; stored."""
    run = FootballRun(spark, source_dir, **kept)
    snapshots = run.read("roster_snapshots").where(F.col("season") <= season)
    earlier = seasons.season_totals(run.prepared_events, run.games.where(F.col("season") < season))
    profiles = forecast.season_profiles(snapshots, seasons.season_summary(earlier, snapshots))
    profiles = run.store.save(profiles, f"season_profiles_{season}")
    return run.store.save(forecast.goal_forecast(profiles, season), f"goal_forecast_{season}")


def goals_rating_regression(spark: SparkSession, source_dir: str, **kept: Unpack[Kept]) -> DataFrame:
    """Least-squares coefficients of goals per game on the 34 ratings."""
    return scoring.goals_rating_regression(spark, FootballRun(spark, source_dir, **kept).summary)

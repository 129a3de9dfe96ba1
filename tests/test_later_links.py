"""Links beyond the four rounds: near names, learned links, seasons and what a delivery changes.

Names and clubs in the hand-built rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.operators.changes import table_changes
from pitchlink.operators.near_text import near_pairs
from pitchlink.plans import near_names, scoring
from pitchlink.plans.football import FootballRun
from pitchlink.plans.linkage import ROUNDS, match_round
from pitchlink.plans.seasons import season_summary, season_totals
from pitchlink.sources.schemas import ROSTER_SNAPSHOTS
from pitchlink.sources.store import TableStore


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "a", "ß"]) + name[at + rng.randrange(2) :]
    return name


def test_near_pairs_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abcß ", k=rng.randrange(26))) for _ in range(120)] + ["", "a" * 400]
    others = [edited(rng, name, rng.randrange(4)) for name in names] + [names[3]]
    left = spark.createDataFrame([(n, i % 2) for i, n in enumerate(names)] + [(None, 0)], "a string, g int")
    right = spark.createDataFrame([(n, i % 2) for i, n in enumerate(others)] + [(None, 0)], "b string, g int")
    for most in (1, 2):
        found = [tuple(r) for r in near_pairs(left, right, ["g"], "a", "b", most).select("g", "a", "b", "edits").collect()]
        want = {
            (i % 2, a, b, edits(a, b))
            for i, a in enumerate(names)
            for j, b in enumerate(others)
            if i % 2 == j % 2 and edits(a, b) <= most
        }
        assert len(found) == len(set(found)) and set(found) == want


def test_forms_of_small_tables_are_not_sent_to_every_executor(spark, capsys):
    names = spark.range(50).select(F.concat(F.lit("name"), "id").alias("a"), F.lit(1).alias("g"))
    near_pairs(names, names.withColumnRenamed("a", "b"), ["g"], "a", "b").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_names_of_one_team(spark):
    players = [("peter kowalsky", "A"), ("jan meier", "A"), ("jon meyer", "A"), ("ana lopes", "B"), ("ana lopes", "A"), ("solo", "A")]
    roster = [(1, "p. kovalski", "A"), (2, "j. maier", "A"), (3, "a. lopez", "B"), (4, "sola", "A"), (5, "s. olo", "A"), (6, " ", "A")]
    roster += [(7, "a. lopez", None), (8, "p. kowalsky", "B")]
    ours = spark.createDataFrame(players + [("", "A"), ("x", None)], "player string, club string")
    theirs = spark.createDataFrame(roster, "id long, name string, club string")
    none = spark.createDataFrame([], "player string, id long")
    run = lambda links: {tuple(r) for r in near_names.near_name_links(ours, theirs, links).collect()}
    # Two players are near "j. maier", until one of them is linked elsewhere.
    assert run(none) == {("peter kowalsky", 1, "A", 2), ("ana lopes", 3, "B", 1), ("solo", 4, "A", 1)}
    linked = spark.createDataFrame([("jon meyer", 99), ("solo", 98)], "player string, id long")
    assert run(linked) == {("peter kowalsky", 1, "A", 2), ("ana lopes", 3, "B", 1), ("jan meier", 2, "A", 1)}


def test_near_names_of_a_small_roster_meet_by_shuffle(spark, capsys):
    people = spark.range(50).select(F.concat(F.lit("ana lopes"), "id").alias("player"), F.lit("A").alias("club"), "id")
    links = spark.range(5).select(F.lit("ana lopes7").alias("player"), "id")
    near_names.near_name_links(people, people.withColumnRenamed("player", "name"), links).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "__form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_links_are_never_collected_on_the_driver(spark, capsys):
    people = spark.range(50).select(F.concat(F.lit("ana lopes"), "id").alias("player"), F.lit("A").alias("club"), "id")
    roster = people.withColumnRenamed("player", "name").withColumn("last_name", F.col("name"))
    keys = roster.select(F.col("name").alias("player"), F.col("club").alias("event_team"), "name", "last_name")
    links = people.select("player", "id").limit(5)
    near_names.near_name_links(people, roster, links).explain()
    for rnd in ROUNDS:
        match_round(keys, roster, rnd, links).explain()
    plans = capsys.readouterr().out
    assert plans.count("LeftAnti") >= 2 * (1 + len(ROUNDS)) and "Broadcast" not in plans


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_name_job_equals_a_comparison_of_all_free_names(spark, data_dir, scale):
    run = FootballRun(spark, f"{data_dir}/{scale}")
    found = {tuple(r) for r in jobs.near_name_links(spark, f"{data_dir}/{scale}").collect()}
    links = run.links.select("player", "id").collect()
    used = {r["player"] for r in links}, {r["id"] for r in links}
    played = run.prepared_events.where("player IS NOT NULL AND event_type != 2").select("player", "event_team").distinct()
    cleaned = played.select("player", near_names.roster_name_key("player").alias("name"), "event_team").collect()
    fits = set()
    for row in run.roster_keys.where("name IS NOT NULL AND club IS NOT NULL").collect():
        theirs = row["name"].strip(" ")
        for player, name, team in cleaned:
            ours = name.strip(" ")
            if player in used[0] or row["id"] in used[1] or team != row["club"] or not ours or not theirs:
                continue
            if (" " in ours) == (" " in theirs) and ours[0] == theirs[0]:
                apart = edits(ours[ours.find(" ") + 1 :], theirs[theirs.find(" ") + 1 :])
                if apart <= 2:
                    fits.add((player, row["id"], team, apart))
    alone = lambda fit: all(o == fit or (o[0] != fit[0] and o[1] != fit[1]) for o in fits)
    assert found == {fit for fit in fits if alone(fit)}


def test_learned_links_agree_with_reviews_they_have_not_seen(spark, data_dir):
    run = FootballRun(spark, f"{data_dir}/sf0.1")
    reviews = scoring.latest_labels(run.read("link_labels")).withColumn("hidden", F.pmod(F.xxhash64("id", "player"), F.lit(5)) == 0)
    hidden = reviews.where("hidden").collect()
    shown = run.read("link_labels").join(reviews.where("NOT hidden").select("player", "id"), ["player", "id"], "left_semi")
    links = jobs.learned_links_from(run, shown).collect()
    assert len(hidden) >= 150 and len(links) == len({r["id"] for r in links})
    assert all(0 <= r["score"] <= 1 for r in links)

    def agreement(pairs):
        both = [r["is_match"] for r in hidden if (r["player"], r["id"]) in pairs]
        return 2 * sum(both) / (len(both) + sum(r["is_match"] for r in hidden))

    learned = agreement({(r["player"], r["id"]) for r in links})
    fixed = agreement({(r["player"], r["id"]) for r in run.links.collect()})
    assert learned >= 0.95 * fixed and learned > 0.8, (learned, fixed)


def test_nothing_to_learn_links_nothing(spark, data_dir):
    run = FootballRun(spark, f"{data_dir}/sf0.001")
    labels = run.read("link_labels")
    assert jobs.learned_links_from(run, labels.where("false")).count() == 0
    assert jobs.learned_links_from(run, labels.where("is_match = 1")).count() == 0


def test_player_is_credited_with_the_club_of_each_season(spark):
    events = [("ana lopes", "A", "g1", 1), ("ana lopes", "B", "g2", 1), ("ana lopes", "B", "g2", 1), ("ana lopes", "A", "g2", 0)]
    rows = [(p, t, g, goal, 1) for p, t, g, goal in events] + [("ana lopes", "B", "g1", 0, 2), ("abe lopes", "C", "g2", 0, 1)]
    log = spark.createDataFrame(rows, "player string, event_team string, id_odsp string, is_goal int, event_type int")
    games = spark.createDataFrame([("g1", 2014), ("g2", 2015)], "id_odsp string, season int")
    listed = [(1, 2014, "A. Lopes", "A"), (1, 2015, "A. Lopes", "B"), (1, 2015, "A. Lopes", "B"), (2, 2015, "Ana Lopes", "C"), (3, 2014, "A. Lopes", "B")]
    snapshots = spark.createDataFrame([r + (None,) * (len(ROSTER_SNAPSHOTS) - 4) for r in listed], _snapshot_schema())
    found = season_summary(season_totals(log, games), snapshots)
    rows = {tuple(r) for r in found.select("player", "id", "season", "club", "sum_goals", "num_of_games").collect()}
    assert rows == {("ana lopes", 1, 2014, "A", 1, 1), ("ana lopes", 1, 2015, "B", 2, 1)}


def _snapshot_schema():
    first = ["id", "season", "name", "club"]
    fields = [ROSTER_SNAPSHOTS[c] for c in first] + [f for f in ROSTER_SNAPSHOTS if f.name not in first]
    return type(ROSTER_SNAPSHOTS)(fields)


def test_changes_turn_the_old_summary_into_the_new(spark, data_dir):
    source, since = f"{data_dir}/sf0.1", "2016-08-01 00:00:00"
    store = TableStore.for_run(spark)
    changes = jobs.summary_changes(spark, source, since, store=store).collect()
    totals = lambda run: {(r["player"], r["id"]): (r["sum_goals"], r["num_of_games"]) for r in run.summary.collect()}
    before, after = totals(FootballRun(spark, source, arrived_before=since)), totals(FootballRun(spark, source, store=store, resume=True))
    assert {r["change"] for r in changes} >= {"changed", "removed"}
    for r in changes:
        key = r["player"], r["id"]
        assert (r["goals_before"], r["games_before"]) == before.pop(key, (None, None))
        if r["change"] != "removed":
            before[key] = r["goals_after"], r["games_after"]
    assert before == after


def test_table_changes(spark):
    old = spark.createDataFrame([(1, 5, None), (2, 5, "x"), (3, None, None)], "k int, n int, t string")
    new = spark.createDataFrame([(1, 5, None), (2, 5, None), (4, None, None)], "k int, n int, t string")
    found = {(r["k"], r["change"]) for r in table_changes(old, new, ["k"], ["n", "t"]).collect()}
    assert found == {(2, "changed"), (3, "removed"), (4, "added")}

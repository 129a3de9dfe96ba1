"""Expected goals: calibrated on games the model has not seen."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.plans.chances import CIRCUMSTANCES, expected_goals, shots
from pitchlink.plans.football import FootballRun
from pitchlink.sources.store import TableStore


def test_probabilities_hold_on_unseen_games(spark, data_dir):
    store = TableStore.for_run(spark)
    table = store.save(shots(FootballRun(spark, f"{data_dir}/sf0.1").raw_events), "shots")
    unseen = F.pmod(F.xxhash64("id_odsp"), F.lit(5)) == 0
    scored = expected_goals(table.where(~unseen), table.where(unseen))
    rows = scored.join(table.select("id_event", *CIRCUMSTANCES), "id_event").collect()
    assert len(rows) == table.where(unseen).count() > 10_000
    alike = defaultdict(set)
    for row in rows:
        alike[tuple(row[c] for c in CIRCUMSTANCES)].add(row["goal_probability"])
    assert all(len(values) == 1 for values in alike.values())
    for column in CIRCUMSTANCES:
        groups = defaultdict(list)
        for row in rows:
            groups[row[column]].append((row["goal_probability"], row["is_goal"]))
        for value, pairs in groups.items():
            if len(pairs) >= 1000:
                off = sum(p - goal for p, goal in pairs) / len(pairs)
                assert abs(off) <= 0.03, (column, value, off)
    share = sum(row["is_goal"] for row in rows) / len(rows)
    loss = lambda p, goal: -math.log(p if goal else 1 - p)
    model = sum(loss(row["goal_probability"], row["is_goal"]) for row in rows)
    # These goals hardly depend on the circumstances, so there is little to win, but nothing may be lost.
    assert model <= 1.002 * sum(loss(share, row["is_goal"]) for row in rows)


def test_rare_circumstances_stay_near_broader_ones(spark):
    columns = ", ".join(f"{c} string" for c in CIRCUMSTANCES)
    near, far, rare = ("3", "1", "0", "1", "0"), ("9", "1", "0", "1", "0"), ("3", "1", "0", "2", "0")
    rows = [("e", "p", int(i % 2 == 0), *near) for i in range(2000)] + [("e", "p", int(i % 20 == 0), *far) for i in range(2000)]
    known = spark.createDataFrame(rows + [("e", "p", 0, *rare)], f"id_event string, player string, is_goal int, {columns}")
    new = ("77", "none", "8", "1", "0")
    scored = spark.createDataFrame([("a", None, 0, *near), ("b", None, 0, *far), ("c", None, 0, *rare), ("d", None, 1, *new)], known.schema)
    found = {r["id_event"]: r["goal_probability"] for r in expected_goals(known, scored).collect()}
    assert abs(found["a"] - 0.5) < 0.01 and abs(found["b"] - 0.05) < 0.01
    assert 0 < found["c"] < found["a"] and 0 < found["d"] < 1
    flat = lambda rows: {r["goal_probability"] for r in expected_goals(rows, scored).collect()}
    assert flat(known.where("is_goal = 0")) == {0.0} and flat(known.where("false")) == {0.5}


def test_players_against_their_chances(spark, data_dir):
    store = TableStore.for_run(spark)
    scored = jobs.expected_goals(spark, f"{data_dir}/sf0.01", store=store)
    totals = store.load("expected_goals_by_player").agg(F.sum("shots"), F.sum("goals"), F.sum("expected_goals")).first()
    named = scored.where("player IS NOT NULL").agg(F.count("*"), F.sum("is_goal"), F.sum("goal_probability")).first()
    assert tuple(totals)[:2] == tuple(named)[:2] and abs(totals[2] - named[2]) < 1e-6

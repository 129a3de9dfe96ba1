"""League tables, appearances, shared names, link quality and the goal forecast.

Names, teams and scores in the hand-built rows are made up for the test.
"""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.plans.appearances import player_appearances, scoring_per_90
from pitchlink.plans.audits import link_quality_by_round
from pitchlink.plans.forecast import FEATURES, HISTORY, goal_forecast, season_profiles
from pitchlink.plans.league_tables import league_tables
from pitchlink.plans.shared_names import shared_names
from pitchlink.sources.store import TableStore


def day(n: int) -> datetime.date:
    return datetime.date(2015, 1, 1) + datetime.timedelta(days=n)


def test_positions_are_shared_and_idle_teams_listed(spark):
    games = [("L", 2014, day(1), "A", "B", 2, 0), ("L", 2014, day(1), "C", "D", 2, 0), ("L", 2014, day(3), "E", "A", 1, 1)]
    schema = "league string, season int, date date, ht string, at string, fthg int, ftag int"
    table = league_tables(spark.createDataFrame(games, schema)).collect()
    positions = {(r["date"], r["team"]): (r["position"], r["points"], r["played"]) for r in table}
    assert len(table) == 10
    assert positions[day(1), "A"] == positions[day(1), "C"] == (1, 3, 1)
    assert positions[day(1), "E"] == (3, 0, 0) and positions[day(1), "B"] == (4, 0, 1)
    assert positions[day(3), "A"] == (1, 4, 2) and positions[day(3), "E"] == (3, 1, 1)
    assert league_tables(spark.createDataFrame([], schema)).count() == 0


def test_minutes_from_coming_on_to_going_off(spark):
    columns = "id_event string, id_odsp string, time int, event_type int, player string, player2 string, player_in string, player_out string, is_goal int, ingested_at int"
    events = [
        ("1", "g", 60, 7, None, None, "sub", "starter", 0, 1),
        ("2", "g", 70, 1, "sub", "helper", None, None, 0, 1),
        ("2", "g", 70, 1, "sub", "helper", None, None, 1, 2),
        ("3", "g", 80, 6, "sub", None, None, None, 0, 1),
        ("4", "g", 95, 7, None, None, "late", "helper", 0, 1),
    ]
    found = player_appearances(spark.createDataFrame(events, columns))
    rows = {r["player"]: tuple(r)[2:] for r in found.collect()}
    assert rows == {"starter": (0, 60, 60, 0), "sub": (60, 80, 20, 1), "helper": (0, 90, 90, 0), "late": (90, 90, 0, 0)}
    rates = {r["player"]: r["goals_per_90"] for r in scoring_per_90(found).collect()}
    assert rates == {"starter": 0.0, "sub": 4.5, "helper": 0.0, "late": None}


def test_all_goals_reach_an_appearance(spark, data_dir):
    store = TableStore.for_run(spark)
    goals = jobs.player_appearances(spark, f"{data_dir}/sf0.01", store=store).agg(F.sum("goals")).first()[0]
    assert goals > 0 and goals == store.load("scoring_per_90").agg(F.sum("goals")).first()[0]


def test_people_behind_a_name_equal_a_count_of_every_day(spark):
    rng = random.Random(5)
    spells = []
    for player in ("p%d" % i for i in range(60)):
        for season in range(rng.randrange(1, 4)):
            for team in rng.sample("ABCD", rng.randrange(1, 4)):
                first = season * 20 + rng.randrange(25)  # seasons may overlap
                spells.append((player, team, season, day(first), day(first + rng.randrange(15)), 1))
    want = {}
    for player in {s[0] for s in spells}:
        teams = [len({t for p, t, _, a, b, _ in spells if p == player and a <= day(d) <= b}) for d in range(90)]
        if max(teams) > 1:
            own = [s for s in spells if s[0] == player]
            want[player] = max(teams), day(teams.index(max(teams))), len({s[1] for s in own}), len(own), int(player == "p1")
    links = spark.createDataFrame([("p1", 7), ("p1", 7)], "player string, id long")
    table = spark.createDataFrame(spells, "player string, team string, season int, first date, last date, goals long")
    assert {r["player"]: tuple(r)[1:] for r in shared_names(table, links).collect()} == want and len(want) > 20


def test_link_quality_without_reviews_or_links(spark):
    links = spark.createDataFrame([("a", 1, 2), ("b", 2, 2), ("c", 3, 4)], "player string, id long, round int")
    verdicts = spark.createDataFrame([("a", 1, 1), ("b", 2, 0), ("c", 3, 1), ("d", 4, 1)], "player string, id long, is_match int")
    rows = sorted(tuple(r) for r in link_quality_by_round(spark, links, verdicts).collect())
    assert rows == [(1, 0, 0, 0, None, 0.0), (2, 2, 2, 1, 0.5, 1 / 3), (3, 0, 0, 0, None, 1 / 3), (4, 1, 1, 1, 1.0, 2 / 3)]
    rows = link_quality_by_round(spark, links.where("false"), verdicts.where("false")).collect()
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0, None, None)}


def test_forecast_of_every_listed_player(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    forecast = jobs.goal_forecast(spark, source, season=2016)
    listed = spark.read.parquet(f"{source}/roster_snapshots.parquet").where("season = 2016").select("id").distinct().count()
    rows = forecast.collect()
    assert len(rows) == len({r["id"] for r in rows}) == listed and all(r["expected_goals"] >= 0 for r in rows)
    summary = jobs.season_summary(spark, source).select("id", "season", "sum_goals").collect()
    earlier = [r["sum_goals"] for r in summary if r["season"] < 2016]
    goals, mean = {r["id"]: r["sum_goals"] for r in summary if r["season"] == 2016}, sum(earlier) / len(earlier)
    expected = {r["id"]: r["expected_goals"] for r in rows}
    error = sum((expected[i] - g) ** 2 for i, g in goals.items())
    # In these tables goals hardly depend on the player, so there is little to win over the mean.
    assert len(goals) > 1000 and error <= 1.05 * sum((mean - g) ** 2 for g in goals.values())


def test_forecast_finds_what_goals_depend_on(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        finishing, striker = rng.randrange(40, 90), i % 3 == 0
        rate = 10 if striker and finishing > 65 else 1
        rows += [(i, season, "ST" if striker else None, finishing, rate) for season in (2014, 2015)]
    listed = spark.createDataFrame(rows, "id long, season int, position string, finishing int, rate int")
    others = {c: F.lit(None).cast("int") for c in FEATURES if c not in HISTORY and c != "finishing"}
    # Players below 1000 have no earlier row.
    summary = listed.where("season = 2014 AND id >= 1000").selectExpr("id", "season", "rate AS sum_goals", "10 AS num_of_games")
    found = goal_forecast(season_profiles(listed.withColumns(others), summary), 2015)
    rows = found.join(listed.where("season = 2015"), "id").collect()
    good, others = ([r["expected_goals"] for r in rows if r["rate"] == rate] for rate in (10, 1))
    assert len(rows) == 3000 and min(good) > 2 * sum(others) / len(others)
    assert sum(good) / len(good) > 6 and sum(others) / len(others) < 3


def test_forecast_without_earlier_seasons(spark, data_dir):
    rows = jobs.goal_forecast(spark, f"{data_dir}/sf0.001", season=2012).collect()
    assert rows and {r["expected_goals"] for r in rows} == {0.0}

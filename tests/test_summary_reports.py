"""Totals and reports on small invented inputs, including the order of sorted reports.

Players, clubs and games are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlink.plans import reports, summary

D = dt.date


def test_totals_count_games_with_events_and_drop_other_teams(spark):
    events = spark.createDataFrame(
        [
            ("jose pena0", "Harbor United 0", "g1", 1),
            ("jose pena0", "Harbor United 0", "g1", 0),
            ("jose pena0", "Elsewhere", "g2", 1),
            ("jose pena0", "Harbor United 0", "g9", 1),
            ("hugo kade0", "Tottenham Hotspur", "g1", 1),
            ("hugo kade0", "Elsewhere", "g3", 1),
            ("old timer0", "Elsewhere", "g3", 1),
            (None, "Harbor United 0", "g2", 1),
        ],
        "player string, event_team string, id_odsp string, is_goal int",
    )
    games = spark.createDataFrame(
        [("g1", D(2016, 1, 1), 2015), ("g2", D(2016, 2, 1), 2015), ("g3", D(2016, 3, 1), 2015), ("g3", D(2016, 3, 1), 2015)],
        "id_odsp string, date date, season int",
    ).dropDuplicates(["id_odsp"])
    counted = summary.counted_grain(summary.event_grain(events), games)
    career = summary.career_totals(counted, spark.createDataFrame([("jose pena0", 0)], "player string, id long"))
    club = summary.club_totals(
        counted, spark.createDataFrame([("hugo kade0", 4, "Tottenham Hotspur")], "player string, id long, club string")
    )
    got = {(r["player"], r["id"]): (r["sum_goals"], r["num_of_games"], r["max_date"]) for r in career.unionByName(club).collect()}
    assert got == {("jose pena0", 0): (2, 2, D(2016, 2, 1)), ("hugo kade0", 4): (1, 1, D(2016, 1, 1))}
    s = spark.createDataFrame([("jose pena0", 0), ("hugo kade0", 4)], "player string, id long")
    unmatched = reports.order_unmatched_players(summary.unmatched_players(counted, s)).collect()
    assert [tuple(r) for r in unmatched] == [("old timer0", 1, D(2016, 3, 1)), (None, 1, D(2016, 2, 1))]
    assert reports.unmatched_scorer_count(summary.unmatched_players(counted, s)).first()["num_of_players"] == 1


def _summary(spark):
    return spark.createDataFrame(
        [
            ("a", 1, "Valle", "5'9", "ST", 12, 12),
            ("b", 2, "Valle", "5'9", "ST", 15, 30),
            ("c", 3, None, "5'9", "CM", 10, 40),
            ("d", 4, "Valle", "5'10", "LW", 20, 10),
            ("e", 5, "Harbor United", "6'5", "CB", 20, 16),
            ("e", 6, "Harbor United", "6'5", "CB", 14, 16),
        ],
        "player string, id long, club string, height string, position string, sum_goals long, num_of_games long",
    )


def test_median_reports_and_order(spark):
    s = _summary(spark)
    assert [tuple(r) for r in reports.median_goals_by_height(s).collect()] == [
        ("5'10", 20.0),
        ("5'9", 13.5),
        ("6'5", 17.0),
    ]
    assert [tuple(r) for r in reports.top_positions(s, top=2).collect()] == [("LW", 20.0), ("CB", 17.0)]
    assert sorted(tuple(r) for r in reports.goals_at_height(s).collect()) == [("6'5", 14), ("6'5", 20)]
    assert [tuple(r) for r in reports.goals_histogram(s).collect()] == [(10, 1), (20, 1)]


def test_rate_reports(spark):
    s = _summary(spark)
    rates = [(r["player"], r["goals_per_game"]) for r in reports.goals_per_game(s).collect()]
    assert rates[:2] == [("e", 1.25), ("a", 1.0)]
    assert [x for _, x in rates] == sorted((x for _, x in rates), reverse=True)
    assert "d" not in {p for p, _ in rates}
    clubs = [(r["club"], round(r["goals_per_game"], 9)) for r in reports.club_goals_per_game(s).collect()]
    assert clubs == [("Harbor United", 2.125), ("Valle", 1.5), (None, 0.25)]


def test_duplicates_and_lookup(spark):
    s = _summary(spark)
    assert [tuple(r) for r in reports.duplicate_players(s).collect()] == [("e", 2)]
    assert reports.duplicate_ids(s).count() == 0
    assert [(r["player"], r["id"]) for r in reports.player_lookup(s).collect()] == [("e", 5), ("e", 6)]
    assert [(r["player"], r["id"]) for r in reports.player_lookup(s, ["b", "a", "zz"]).collect()] == [("a", 1), ("b", 2)]
    assert reports.summary_row_count(s).first()["num_of_rows"] == 6


def test_unmatched_roster(spark):
    s = _summary(spark)
    roster = spark.createDataFrame([(1, "x"), (5, "y"), (99, "z"), (98, None)], "id long, name string")
    assert sorted(r["id"] for r in reports.unmatched_roster(roster, s).collect()) == [98, 99]
    assert reports.unmatched_roster_count(roster, s).first()["num_of_players"] == 2


def test_no_python_or_cartesian_nodes_in_summary_plan(spark, data_dir):
    from pitchlink.plans.football import FootballRun

    run = FootballRun(spark, f"{data_dir}/sf0.001")
    plans = [
        run.summary._jdf.queryExecution().executedPlan().toString(),
        summary.career_totals(run.counted, run.cascade.unscoped())._jdf.queryExecution().executedPlan().toString(),
        reports.unmatched_roster(run.roster, run.summary)._jdf.queryExecution().executedPlan().toString(),
    ]
    for plan in plans:
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_event_scan_reads_only_needed_columns(spark, data_dir):
    from pitchlink.plans.football import FootballRun

    run = FootballRun(spark, f"{data_dir}/sf0.001")
    plan = summary.event_grain(run.prepared_events).where(F.col("player") == "x")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "text" not in scan.split("ReadSchema:")[1]
    assert "PushedFilters: [IsNotNull(player), EqualTo(player,x)]" in scan

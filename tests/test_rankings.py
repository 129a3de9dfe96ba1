"""Playmaker ranks and team strengths against direct numpy solutions, and streamed final scores."""

from __future__ import annotations

import numpy as np

from pitchlink import jobs
from pitchlink.operators.ranks import node_ranks
from pitchlink.plans import analytics
from pitchlink.plans.football import FootballRun
from pitchlink.plans.strengths import team_strengths
from pitchlink.sources.store import TableStore
from pitchlink.streaming.feeds import event_stream
from pitchlink.streaming.final_scores import FinalScores


def solved_ranks(pairs):
    names = sorted({n for a, s, _ in pairs for n in (a, s)})
    at = {n: i for i, n in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for assister, scorer, goals in pairs:
        links[at[assister], at[scorer]] += goals
    scored = links.sum(axis=0)
    links = np.where(scored > 0, links / np.where(scored > 0, scored, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * links, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


def test_playmaker_ranks_solve_their_equations(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = jobs.playmaker_ranks(spark, source).collect()
    pairs = [tuple(r) for r in jobs.assist_pairs(spark, source).where("assister != scorer").collect()]
    want = solved_ranks(pairs)
    assert len(rows) == len(want) and abs(sum(r["score"] for r in rows) - 1) < 1e-9
    assert all(abs(r["score"] / want[r["player"]] - 1) < 1e-8 for r in rows)
    assert all(r["assists"] == sum(n for a, _, n in pairs if a == r["player"]) for r in rows)


def test_playmakers_in_a_circle_and_without_pairs(spark):
    # Made-up names: b and c set each other up, a only scores, d only assists, e assists alone.
    pairs = [("b", "c", 2), ("c", "b", 1), ("d", "a", 3), ("b", "a", 1), ("e", "e", 9)]
    frame = spark.createDataFrame(pairs, "assister string, scorer string, goals long")
    found = {r["player"]: r["score"] for r in analytics.playmaker_ranks(frame, TableStore.for_run(spark)).collect()}
    want = solved_ranks(pairs[:-1])
    assert found.keys() == want.keys() and all(abs(found[p] - want[p]) < 1e-9 for p in want)
    assert analytics.playmaker_ranks(frame.where("false"), TableStore.for_run(spark)).count() == 0


def test_rank_steps_do_not_send_scores_to_every_executor(spark, capsys):
    class Explained(TableStore):
        def save(self, df, name, *options):
            if name.startswith("ranks_"):
                df.explain()
            return super().save(df, name, *options)

    edges = spark.range(9).selectExpr("id AS giver", "(id + 1) % 9 AS taker", "1 AS weight")
    node_ranks(edges, "giver", "taker", "weight", Explained(spark, TableStore.for_run(spark).root), tolerance=0.5)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_strengths_maximise_the_stated_value(spark, data_dir):
    games = FootballRun(spark, f"{data_dir}/sf0.1").games
    rows = team_strengths(games).collect()
    league = rows[0]["league"]
    teams = {r["team"]: r for r in rows if r["league"] == league}
    played = [r for r in games.collect() if r["league"] == league]
    assert teams.keys() == {t for g in played for t in (g["ht"], g["at"])}
    # The value is flat at its maximum: each factor's goals less those expected equal its logarithm.
    slopes = {(kind, t): 0.0 for t in teams for kind in ("attack", "leakiness")} | {"base": 0.0, "home": 0.0}
    for g in played:
        one, two = teams[g["ht"]], teams[g["at"]]
        home = g["fthg"] - one["base"] * one["home_advantage"] * one["attack"] * two["leakiness"]
        away = g["ftag"] - one["base"] * two["attack"] * one["leakiness"]
        slopes["base"] += home + away
        slopes["home"] += home
        for key, off in (("attack", g["ht"]), home), (("leakiness", g["at"]), home), (("attack", g["at"]), away), (("leakiness", g["ht"]), away):
            slopes[key] += off
    any_team = next(iter(teams.values()))
    factors = {(k, t): r[k] for t, r in teams.items() for k in ("attack", "leakiness")}
    factors |= {"base": any_team["base"], "home": any_team["home_advantage"]}
    assert max(abs(slopes[k] - np.log(factors[k])) for k in factors) < 1e-6
    assert all(r["n_games"] == sum(t in (g["ht"], g["at"]) for g in played) for t, r in teams.items())


def test_strengths_foretell_unseen_games(spark):
    # A made-up league whose teams differ in strength: scores are drawn from known rates.
    rng = np.random.default_rng(8)
    attack, leak = np.exp(rng.normal(0, 0.4, (2, 12)))
    pairings = [(h, a) for h in range(12) for a in range(12) if h != a]
    draw = lambda h, a: (int(rng.poisson(1.6 * attack[h] * leak[a])), int(rng.poisson(1.2 * attack[a] * leak[h])))
    known = [("L", f"t{h}", f"t{a}", *draw(h, a)) for h, a in pairings * 2]
    games = spark.createDataFrame(known, "league string, ht string, at string, fthg int, ftag int")
    teams = {r["team"]: r for r in team_strengths(games).collect()}
    means = np.array([g[3:] for g in known]).mean(axis=0)
    ours = plain = 0.0
    for h, a in pairings:
        one, two, goals = teams[f"t{h}"], teams[f"t{a}"], np.array(draw(h, a))
        rates = one["base"] * np.array([one["home_advantage"] * one["attack"] * two["leakiness"], two["attack"] * one["leakiness"]])
        ours += (goals * np.log(rates) - rates).sum()
        plain += (goals * np.log(means) - means).sum()
    assert ours > plain


def test_final_scores_survive_restarts_and_replays(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    want = {tuple(r) for r in jobs.stream_final_scores(spark, source).collect()}
    events = FootballRun(spark, source).raw_events
    cuts = events.selectExpr("percentile_approx(unix_micros(ingested_at), array(0.3, 0.7))").first()[0]
    part = f"CASE WHEN unix_micros(ingested_at) < {cuts[0]} THEN 0 WHEN unix_micros(ingested_at) < {cuts[1]} THEN 1 ELSE 2 END"
    scores = FinalScores(TableStore(spark, str(tmp_path / "store")))
    seen: set = set()
    for n in range(3):
        events.where(f"{part} = {n}").coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        found = {tuple(r) for r in scores.run(event_stream(spark, str(tmp_path / "feed"))).collect()}
        assert seen <= found  # a published score never changes
        seen = found
    assert seen == want
    late = scores.late.read()
    tables = lambda: (sorted(map(tuple, scores.published.read().collect())), late.count(), spark.read.parquet(scores.store.path("open_games_0")).count())
    before = tables()
    # The last batch again, as after a failure before its progress was noted.
    scores.apply(events.where(f"{part} = 2"), 2)
    assert tables() == before
    ended = scores.published.read().select("id_odsp", "closed_at")
    unique = events.dropDuplicates(["id_event", "ingested_at"]).join(ended, "id_odsp")
    assert before[1] == unique.where("ingested_at > closed_at").count() > 0

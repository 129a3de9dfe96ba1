"""Jobs without an exact SQL statement, checked against brute force, exact values or held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.operators.components import connected_components
from pitchlink.operators.graph import bipartite_components, component_sizes
from pitchlink.operators.learn import least_squares
from pitchlink.plans import audits, linkage, scoring
from pitchlink.plans.football import FootballRun
from pitchlink.sources.schemas import RATINGS
from pitchlink.sources.store import TableStore


@pytest.fixture(scope="module")
def run01(spark, data_dir):
    return FootballRun(spark, f"{data_dir}/sf0.01")


def test_least_squares_matches_numpy_including_singular(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(1, 99, size=(200, 4)).astype(float)
    x[:, 3] = x[:, 1] * 2  # a dependent column: the minimum-norm solution is asked for
    y = rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, d double, y double")
    coef, n = least_squares(df.repartition(5), ["a", "b", "c", "d"], "y")
    design = np.column_stack([np.ones(200), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert n == 200
    assert np.allclose(coef, want, atol=1e-6)


def test_rating_regression_job(spark, data_dir):
    out = jobs.goals_rating_regression(spark, f"{data_dir}/sf0.1").collect()
    assert [r["term"] for r in out][:2] == ["intercept", "crossing"] and len(out) == 35
    summary = FootballRun(spark, f"{data_dir}/sf0.1").summary.where("num_of_games > 10").toPandas()
    rows = summary.dropna(subset=RATINGS)
    design = np.column_stack([np.ones(len(rows)), rows[list(RATINGS)].to_numpy(float)])
    want = np.linalg.lstsq(design, (rows["sum_goals"] / rows["num_of_games"]).to_numpy(float), rcond=None)[0]
    assert {r["n"] for r in out} == {len(rows)}
    assert np.allclose([r["coefficient"] for r in out], want, atol=1e-6)


def test_long_chain_takes_few_steps(spark):
    """A chain of 3,000 nodes in mixed order: one component, found in steps that grow with its logarithm."""
    nodes = list(range(3001))
    random.Random(2).shuffle(nodes)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(9001, 9002)], "a int, b int")
    store = TableStore.for_run(spark)
    found = {r["node"]: r["component"] for r in connected_components(chain, "a", "b", store, "chain").collect()}
    assert found == {n: 0 for n in nodes} | {9001: 9001, 9002: 9001}
    assert not store.exists("chain_16")


def test_components_match_union_find(spark, run01):
    edges = audits.candidate_pairs(run01.event_keys, run01.roster_keys).select("player", "id")
    store = TableStore.for_run(spark)
    _, labels = bipartite_components(edges, "player", "id", store)
    got = {tuple(r) for r in component_sizes(edges, labels, "player", "id").collect()}
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    pairs = [(r["player"], r["id"]) for r in edges.collect()]
    for p, i in pairs:
        parent[find(("p", p))] = find(("i", i))
    groups: dict = {}
    for p, i in pairs:
        groups.setdefault(find(("i", i)), []).append((p, i))
    want = {
        (min(i for _, i in g), len({p for p, _ in g}), len({i for _, i in g}), len(g)) for g in groups.values()
    }
    assert got == want


def _union_find_components(pairs):
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for p, i in pairs:
        parent[find(("p", p))] = find(("i", i))
    groups: dict = {}
    for p, i in pairs:
        groups.setdefault(find(("i", i)), []).append((p, i))
    return {(min(i for _, i in g), len({p for p, _ in g}), len({i for _, i in g}), len(g)) for g in groups.values()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ambiguity_components_without_pairs_match_pair_graph(spark, data_dir, scale):
    run = FootballRun(spark, f"{data_dir}/{scale}")
    got = [tuple(r) for r in audits.ambiguity_components(run.event_keys, run.roster_keys, run.store).collect()]
    pairs = {(r["player"], r["id"]) for r in audits.candidate_pairs(run.event_keys, run.roster_keys).collect()}
    assert len(got) == len(set(got)) and set(got) == _union_find_components(pairs)


def test_ambiguity_components_on_overlapping_keys(spark):
    # Made-up names for the test: single-word names (exact and initial keys coincide), one pair
    # sharing all three keys, a hyphenated player, an empty surname and NULL roster keys.
    events = spark.createDataFrame(
        [("rafa", "x"), ("rafa", "y"), ("j. silva", "x"), ("jon silva", "z"), ("ana silva", "z"),
         ("eik-sig", "x"), ("ab ", "x"), ("lone", "q")],
        "player string, event_team string",
    )
    keys = linkage.event_match_keys(events)
    roster = spark.createDataFrame(
        [(1, "rafa", "rafa", "x"), (2, "j. silva", "silva", "x"), (3, "a. silva", "silva", None),
         (4, "m. silva", "silva", "z"), (5, None, None, None), (6, "a. ", "", "x"), (7, "other", "other", "q")],
        "id bigint, name string, last_name string, club string",
    )
    store = TableStore.for_run(spark)
    got = {tuple(r) for r in audits.ambiguity_components(keys, roster, store).collect()}
    pairs = {(r["player"], r["id"]) for r in audits.candidate_pairs(keys, roster).collect()}
    assert got == _union_find_components(pairs)
    assert (1, 1, 1, 1) in got


def test_until_stable_first_pass_equals_rounds_three_and_four(spark, run01):
    out = linkage.match_until_stable(run01.cascade)
    first = {(r["player"], r["id"]) for r in out.where(F.col("pass") == 1).collect()}
    want = {(r["player"], r["id"]) for r in run01.cascade.round(3).unionByName(run01.cascade.round(4)).collect()}
    assert first == want
    rows = out.collect()
    assert len({r["player"] for r in rows}) == len(rows) == len({r["id"] for r in rows})


def test_approximate_answers_within_bounds(spark, run01):
    events = run01.prepared_events
    exact = {
        r["event_team"]: r["n"]
        for r in events.where(F.col("event_team").isNotNull()).groupBy("event_team").agg(F.count_distinct("player").alias("n")).collect()
    }
    approx = {r["event_team"]: r["n_players"] for r in jobs.approx_distinct_players_by_team(spark, run01.source_dir).collect()}
    assert approx.keys() == exact.keys()
    for team, n in exact.items():
        assert abs(approx[team] - n) <= (1 if n < 20 else 0.05 * n)
    goals = {
        r["player"]: r["g"]
        for r in run01.raw_events.where(F.col("player").isNotNull()).groupBy("player").agg(F.sum("is_goal").alias("g")).collect()
    }
    total = sum(goals.values())
    g100 = sorted(goals.values(), reverse=True)[99]
    top = {r["player"]: r["goals"] for r in jobs.approx_top_scorers(spark, run01.source_dir).collect()}
    assert len(top) <= 100
    assert all(abs(v - goals[p]) <= 0.001 * total for p, v in top.items())
    assert all(p in top for p, v in goals.items() if v > g100 + 0.002 * total)
    assert not any(p in top for p, v in goals.items() if v < g100 - 0.002 * total)


def test_approx_median_rank_bound(spark, data_dir):
    run = FootballRun(spark, f"{data_dir}/sf0.1")
    rows = run.summary.where(F.col("sum_goals") > 10).select("height", "sum_goals").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["height"], []).append(r["sum_goals"])
    got = {r["height"]: r["median_goals"] for r in jobs.approx_median_goals_by_height(spark, run.source_dir).collect()}
    assert got.keys() == groups.keys()
    for h, vals in groups.items():
        vals.sort()
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[h]]
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_sampled_links_properties(spark, data_dir):
    run = FootballRun(spark, f"{data_dir}/sf0.1")
    links = run.links
    sample = [tuple(r) for r in audits.sampled_links(links, 0.01, seed=5).collect()]
    again = [tuple(r) for r in audits.sampled_links(links.repartition(3), 0.01, seed=5).collect()]
    assert sorted(sample) == sorted(again)
    everything = {(r["player"], r["id"], r["club"], r["round"]) for r in links.collect()}
    assert set(sample) <= everything and len(set(sample)) == len(sample)
    n = len(everything)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def _auc(scored):
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_link_scores_reach_auc_on_held_out_reviews(spark, data_dir):
    run = FootballRun(spark, f"{data_dir}/sf0.1")
    labels = run.read("link_labels")
    verdicts = {(r["player"], r["id"]): r["is_match"] for r in scoring.latest_labels(labels).collect()}
    pairs = sorted(verdicts)
    random.Random(11).shuffle(pairs)
    hidden = set(pairs[: len(pairs) // 5])
    hidden_df = spark.createDataFrame(list(hidden), "player string, id long")
    training = labels.join(hidden_df, ["player", "id"], "left_anti")
    candidates = audits.candidate_pairs(run.event_keys, run.roster_keys)
    scores = scoring.learned_link_scores(training, candidates, run.event_keys, run.roster_keys, extra_pairs=hidden_df)
    got = {(r["player"], r["id"]): r["score"] for r in scores.join(hidden_df, ["player", "id"]).collect()}
    assert set(got) == hidden
    assert all(0.0 <= s <= 1.0 for s in got.values())
    assert _auc([(got[k], verdicts[k]) for k in hidden]) >= 0.9
